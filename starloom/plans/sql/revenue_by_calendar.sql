-- Revenue of valid orders by calendar year, month name and weekday.
, per_day AS (SELECT order_date, count(*) AS n, sum(total_amount) AS s FROM valid_orders GROUP BY 1),
matched AS (
    SELECT d."year" AS year_number, d."month" AS month_number, d.day_of_week, p.n, p.s
    FROM per_day p LEFT JOIN silver_dates d ON d."date" = p.order_date
)
SELECT year_number, month_number, day_of_week, sum(n) AS orders, CAST(sum(s) AS DECIMAL(38, 2)) AS revenue
FROM matched GROUP BY 1, 2, 3

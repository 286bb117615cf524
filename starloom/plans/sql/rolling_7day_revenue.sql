-- Trailing seven-day orders and revenue for every day in the valid order range.
, daily AS (SELECT order_date AS day, count(*) AS n, sum(total_amount) AS s FROM valid_orders GROUP BY 1),
days AS (
    SELECT CAST(generate_series AS DATE) AS day
    FROM generate_series((SELECT CAST(min(day) AS TIMESTAMP) FROM daily), (SELECT CAST(max(day) AS TIMESTAMP) FROM daily), INTERVAL 1 DAY)
), filled AS (
    SELECT d.day, coalesce(x.n, 0) AS orders, CAST(coalesce(x.s, 0) AS DECIMAL(38, 2)) AS revenue
    FROM days d LEFT JOIN daily x USING (day)
)
SELECT day, orders, revenue, sum(orders) OVER w AS orders_7d, CAST(sum(revenue) OVER w AS DECIMAL(38, 2)) AS revenue_7d
FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)

-- A gap-free calendar from the first to the last silver order date.
, days AS (
    SELECT CAST(generate_series AS DATE) AS d
    FROM generate_series((SELECT CAST(min(order_date) AS TIMESTAMP) FROM silver_orders),
                         (SELECT CAST(max(order_date) AS TIMESTAMP) FROM silver_orders), INTERVAL 1 DAY)
)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, d AS "date", strftime(d, '%A') AS day_of_week,
       strftime(d, '%B') AS "month", CAST(year(d) AS INTEGER) AS "year"
FROM days

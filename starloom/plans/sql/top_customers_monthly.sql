-- The ten highest-spending customers per month.
, spend AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, customer_id,
           CAST(sum(total_amount) AS DECIMAL(38, 2)) AS spend, count(*) AS orders
    FROM valid_orders GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY order_month ORDER BY spend DESC, customer_id) AS INTEGER) AS "rank"
    FROM spend
)
SELECT order_month, "rank", customer_id, spend, orders FROM ranked WHERE "rank" <= 10

-- Daily valid orders, distinct buyers, revenue and average order value.
SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS revenue, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM valid_orders GROUP BY order_date

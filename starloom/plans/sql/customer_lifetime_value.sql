-- Per customer: valid orders, first and last order date, total and average spend.
SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS total_spent,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM valid_orders GROUP BY customer_id

-- Per order date, first-time versus returning buyers and their revenue.
, firsts AS (SELECT customer_id, min(order_date) AS first_day FROM valid_orders GROUP BY 1),
per_day AS (
    SELECT v.order_date, v.customer_id, sum(v.total_amount) AS spend, v.order_date = f.first_day AS is_new
    FROM valid_orders v JOIN firsts f USING (customer_id)
    GROUP BY v.order_date, v.customer_id, f.first_day
)
SELECT order_date,
       count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(spend) FILTER (WHERE is_new), 0) AS DECIMAL(38, 2)) AS new_revenue,
       CAST(coalesce(sum(spend) FILTER (WHERE NOT is_new), 0) AS DECIMAL(38, 2)) AS returning_revenue
FROM per_day GROUP BY order_date

-- Days between consecutive valid orders per customer with at least two.
, gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
    FROM valid_orders
)
SELECT customer_id, count(*) AS gaps, avg(gap) AS avg_gap_days, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id

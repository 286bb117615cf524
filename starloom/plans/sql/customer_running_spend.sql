-- Each valid order's sequence number and running spend within its customer.
SELECT customer_id, order_id, order_date, total_amount,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(sum(total_amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS running_total
FROM valid_orders
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)

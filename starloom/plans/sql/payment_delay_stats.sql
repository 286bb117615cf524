-- Days from order to payment by order month.
, delays AS (
    SELECT y.payment_date - o.order_date AS delay, strftime(o.order_date, '%Y-%m') AS order_month
    FROM silver_payments y JOIN valid_orders o USING (order_id)
    WHERE y.payment_amount > 0 AND y.payment_date IS NOT NULL
)
SELECT order_month, count(*) AS payments, avg(delay) AS avg_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE delay < 0) AS early_payments
FROM delays GROUP BY 1

-- Each valid order's total against its positive payments.
, paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_amount) AS paid FROM silver_payments WHERE payment_amount > 0 GROUP BY 1
), rec AS (
    SELECT o.order_id, o.total_amount, coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(38, 2)) AS paid
    FROM valid_orders o LEFT JOIN paid p USING (order_id)
)
SELECT order_id, total_amount, payments, paid,
       CASE WHEN paid = total_amount THEN 'paid' WHEN paid = 0 THEN 'unpaid'
            WHEN paid < total_amount THEN 'underpaid' ELSE 'overpaid' END AS status
FROM rec

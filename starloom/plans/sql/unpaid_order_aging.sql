-- Outstanding balance of unpaid and underpaid orders by age as of 2024-12-31.
, paid AS (
    SELECT order_id, sum(payment_amount) AS paid FROM silver_payments WHERE payment_amount > 0 GROUP BY 1
), rec AS (
    SELECT o.order_date, o.total_amount, CAST(coalesce(p.paid, 0) AS DECIMAL(38, 2)) AS paid
    FROM valid_orders o LEFT JOIN paid p USING (order_id)
), open_orders AS (
    SELECT *, CASE WHEN paid = 0 THEN 'unpaid' ELSE 'underpaid' END AS status, DATE '2024-12-31' - order_date AS age
    FROM rec WHERE paid <> total_amount AND (paid = 0 OR paid < total_amount)
)
SELECT status,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_bucket,
       count(*) AS orders, CAST(sum(total_amount - paid) AS DECIMAL(38, 2)) AS outstanding
FROM open_orders GROUP BY 1, 2

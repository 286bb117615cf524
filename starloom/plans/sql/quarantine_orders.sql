-- Every raw order row with its quarantine flag and first failing rule.
WITH flagged AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer' WHEN total_amount IS NULL THEN 'missing_amount'
                   WHEN total_amount < 0 THEN 'negative_amount' END AS reason
    FROM raw_orders
)
SELECT order_id, order_date, customer_id, total_amount, source_file, reason IS NOT NULL AS quarantined, reason FROM flagged

-- Every raw payment with its quarantine flag and first failing rule.
WITH clean_orders AS (
    SELECT DISTINCT order_id FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL AND total_amount >= 0
), flagged AS (
    SELECT p.*, CASE WHEN p.payment_amount IS NULL OR p.payment_amount <= 0 THEN 'bad_amount'
                     WHEN p.order_id IS NULL OR p.order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'order_not_clean' END AS reason
    FROM raw_payments p
)
SELECT payment_id, order_id, payment_date, payment_amount, source_file, reason IS NOT NULL AS quarantined, reason FROM flagged

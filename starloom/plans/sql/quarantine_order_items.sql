-- Every raw order line with its quarantine flag and first failing rule.
WITH clean_orders AS (
    SELECT DISTINCT order_id FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL AND total_amount >= 0
), flagged AS (
    SELECT i.*, CASE WHEN i.quantity IS NULL OR i.quantity <= 0 THEN 'bad_quantity'
                     WHEN i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'order_not_clean' END AS reason
    FROM raw_order_items i
)
SELECT order_item_id, order_id, product_id, quantity, price, source_file, reason IS NOT NULL AS quarantined, reason FROM flagged

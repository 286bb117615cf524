-- Rows the source filed wrongly: invalid in clean files, valid in dirty files.
SELECT 'raw_orders' AS table_name, 'invalid_in_clean_file' AS direction,
       count(*) FILTER (WHERE (customer_id IS NULL OR total_amount IS NULL OR total_amount < 0) AND NOT contains(source_file, '_dirty_')) AS "rows" FROM raw_orders
UNION ALL
SELECT 'raw_orders', 'valid_in_dirty_file', count(*) FILTER (WHERE NOT (customer_id IS NULL OR total_amount IS NULL OR total_amount < 0) AND contains(source_file, '_dirty_')) FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'invalid_in_clean_file' AS direction,
       count(*) FILTER (WHERE (quantity IS NULL OR quantity <= 0) AND NOT contains(source_file, '_dirty_')) AS "rows" FROM raw_order_items
UNION ALL
SELECT 'raw_order_items', 'valid_in_dirty_file', count(*) FILTER (WHERE NOT (quantity IS NULL OR quantity <= 0) AND contains(source_file, '_dirty_')) FROM raw_order_items
UNION ALL
SELECT 'raw_payments' AS table_name, 'invalid_in_clean_file' AS direction,
       count(*) FILTER (WHERE (payment_amount IS NULL OR payment_amount <= 0) AND NOT contains(source_file, '_dirty_')) AS "rows" FROM raw_payments
UNION ALL
SELECT 'raw_payments', 'valid_in_dirty_file', count(*) FILTER (WHERE NOT (payment_amount IS NULL OR payment_amount <= 0) AND contains(source_file, '_dirty_')) FROM raw_payments

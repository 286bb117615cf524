-- Per raw table and drop file: rows, missing keys, rule failures and bad dates.
SELECT 'raw_customers' AS table_name, source_file,
       CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS batch_date,
       contains(source_file, '_dirty_') AS dirty_file, count(*) AS "rows",
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE FALSE) AS rule_failures,
       count(*) FILTER (WHERE (join_date IS NOT NULL AND (NOT regexp_matches(join_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(join_date, '%Y-%m-%d') IS NULL))) AS bad_dates
FROM raw_customers GROUP BY source_file
UNION ALL
SELECT 'raw_products' AS table_name, source_file,
       CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS batch_date,
       contains(source_file, '_dirty_') AS dirty_file, count(*) AS "rows",
       count(*) FILTER (WHERE product_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE FALSE) AS rule_failures,
       count(*) FILTER (WHERE FALSE) AS bad_dates
FROM raw_products GROUP BY source_file
UNION ALL
SELECT 'raw_dates' AS table_name, source_file,
       CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS batch_date,
       contains(source_file, '_dirty_') AS dirty_file, count(*) AS "rows",
       count(*) FILTER (WHERE date_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE FALSE) AS rule_failures,
       count(*) FILTER (WHERE ("date" IS NOT NULL AND (NOT regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime("date", '%Y-%m-%d') IS NULL))) AS bad_dates
FROM raw_dates GROUP BY source_file
UNION ALL
SELECT 'raw_orders' AS table_name, source_file,
       CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS batch_date,
       contains(source_file, '_dirty_') AS dirty_file, count(*) AS "rows",
       count(*) FILTER (WHERE order_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE customer_id IS NULL OR total_amount IS NULL OR total_amount < 0) AS rule_failures,
       count(*) FILTER (WHERE (order_date IS NOT NULL AND (NOT regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(order_date, '%Y-%m-%d') IS NULL))) AS bad_dates
FROM raw_orders GROUP BY source_file
UNION ALL
SELECT 'raw_order_items' AS table_name, source_file,
       CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS batch_date,
       contains(source_file, '_dirty_') AS dirty_file, count(*) AS "rows",
       count(*) FILTER (WHERE order_item_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS rule_failures,
       count(*) FILTER (WHERE FALSE) AS bad_dates
FROM raw_order_items GROUP BY source_file
UNION ALL
SELECT 'raw_payments' AS table_name, source_file,
       CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS batch_date,
       contains(source_file, '_dirty_') AS dirty_file, count(*) AS "rows",
       count(*) FILTER (WHERE payment_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE payment_amount IS NULL OR payment_amount <= 0) AS rule_failures,
       count(*) FILTER (WHERE (payment_date IS NOT NULL AND (NOT regexp_matches(payment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(payment_date, '%Y-%m-%d') IS NULL))) AS bad_dates
FROM raw_payments GROUP BY source_file

-- unique and not_null on each silver key.
, keyed AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS v FROM silver_customers
    UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR) FROM silver_products
    UNION ALL SELECT 'dates', 'date', CAST("date" AS VARCHAR) FROM silver_dates
    UNION ALL SELECT 'orders', 'order_id', CAST(order_id AS VARCHAR) FROM silver_orders
    UNION ALL SELECT 'order_items', 'order_item_id', CAST(order_item_id AS VARCHAR) FROM silver_order_items
    UNION ALL SELECT 'payments', 'payment_id', CAST(payment_id AS VARCHAR) FROM silver_payments
), per_value AS (
    SELECT table_name, column_name, v, count(*) AS n FROM keyed GROUP BY ALL
), summary AS (
    SELECT table_name, column_name,
           count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS dup_values,
           coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS null_rows
    FROM per_value GROUP BY ALL
)
SELECT table_name, column_name, 'unique' AS test, dup_values AS failures, dup_values = 0 AS passed FROM summary
UNION ALL
SELECT table_name, column_name, 'not_null', CAST(null_rows AS BIGINT), null_rows = 0 FROM summary

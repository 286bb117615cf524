-- The five most frequent values of each main foreign key and their share of rows.
WITH counted AS (
    SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, count(*) AS "rows",
           count(*) / (SELECT count(*) FROM raw_orders) AS share
    FROM raw_orders GROUP BY customer_id
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id, count(*), count(*) / (SELECT count(*) FROM raw_order_items)
    FROM raw_order_items GROUP BY product_id
    UNION ALL
    SELECT 'raw_order_items', 'order_id', order_id, count(*), count(*) / (SELECT count(*) FROM raw_order_items)
    FROM raw_order_items GROUP BY order_id
    UNION ALL
    SELECT 'raw_payments', 'order_id', order_id, count(*), count(*) / (SELECT count(*) FROM raw_payments)
    FROM raw_payments GROUP BY order_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY "rows" DESC, key_value ASC NULLS FIRST) AS INTEGER) AS "rank"
    FROM counted
)
SELECT table_name, column_name, "rank", key_value, "rows", share FROM ranked WHERE "rank" <= 5

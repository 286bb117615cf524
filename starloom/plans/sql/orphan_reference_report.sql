-- Broken references between silver tables.
SELECT 'order_items.order_id' AS check_name, count(*) AS child_rows,
       count(*) FILTER (WHERE c.order_id IS NULL OR c.order_id = 0) AS missing,
       count(*) FILTER (WHERE NOT (c.order_id IS NULL OR c.order_id = 0) AND c.order_id NOT IN (SELECT order_id FROM silver_orders)) AS orphans
FROM silver_order_items c
UNION ALL
SELECT 'order_items.product_id', count(*),
       count(*) FILTER (WHERE c.product_id IS NULL OR c.product_id = 0),
       count(*) FILTER (WHERE NOT (c.product_id IS NULL OR c.product_id = 0) AND c.product_id NOT IN (SELECT product_id FROM silver_products))
FROM silver_order_items c
UNION ALL
SELECT 'orders.customer_id', count(*),
       count(*) FILTER (WHERE c.customer_id IS NULL OR c.customer_id = 0),
       count(*) FILTER (WHERE NOT (c.customer_id IS NULL OR c.customer_id = 0) AND c.customer_id NOT IN (SELECT customer_id FROM silver_customers))
FROM silver_orders c
UNION ALL
SELECT 'payments.order_id', count(*),
       count(*) FILTER (WHERE c.order_id IS NULL OR c.order_id = 0),
       count(*) FILTER (WHERE NOT (c.order_id IS NULL OR c.order_id = 0) AND c.order_id NOT IN (SELECT order_id FROM silver_orders))
FROM silver_payments c
UNION ALL
SELECT 'orders.order_date', count(*),
       count(*) FILTER (WHERE c.order_date IS NULL),
       count(*) FILTER (WHERE c.order_date IS NOT NULL AND c.order_date NOT IN (SELECT "date" FROM silver_dates WHERE "date" IS NOT NULL))
FROM silver_orders c

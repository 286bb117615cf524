-- Raw keys sent more than once, with lines, distinct versions and drops.
SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS "rows",
       count(DISTINCT row(customer_id, customer_name, email, join_date)) AS versions, count(DISTINCT source_file) AS drops
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_products' AS table_name, product_id AS key_value, count(*) AS "rows",
       count(DISTINCT row(product_id, product_name, category, price)) AS versions, count(DISTINCT source_file) AS drops
FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_dates' AS table_name, date_id AS key_value, count(*) AS "rows",
       count(DISTINCT row(date_id, "date", day_of_week, "month", "year")) AS versions, count(DISTINCT source_file) AS drops
FROM raw_dates WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders' AS table_name, order_id AS key_value, count(*) AS "rows",
       count(DISTINCT row(order_id, order_date, customer_id, total_amount)) AS versions, count(DISTINCT source_file) AS drops
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_order_items' AS table_name, order_item_id AS key_value, count(*) AS "rows",
       count(DISTINCT row(order_item_id, order_id, product_id, quantity, price)) AS versions, count(DISTINCT source_file) AS drops
FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_payments' AS table_name, payment_id AS key_value, count(*) AS "rows",
       count(DISTINCT row(payment_id, order_id, payment_date, payment_amount)) AS versions, count(DISTINCT source_file) AS drops
FROM raw_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1

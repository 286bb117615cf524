-- Rows written per layer and table by one run into empty storage.
, fact AS (
    SELECT o.order_id, o.order_date, o.customer_id, o.total_amount AS order_total_amount,
           i.order_item_id, i.product_id, i.quantity AS order_item_quantity, i.price AS order_item_unit_price,
           i.item_total AS order_item_total_amount,
           p.product_name, p.category AS product_category, p.price AS product_list_price,
           c.first_name AS customer_first_name, c.last_name AS customer_last_name, c.full_name AS customer_full_name,
           c.email AS customer_email, c.join_date AS customer_join_date,
           d.day_of_week AS order_day_of_week, d."month" AS order_month, d."year" AS order_year,
           y.payment_id, y.payment_date, y.payment_amount, o.source_table
    FROM silver_orders o
    JOIN silver_order_items i ON i.order_id = o.order_id
    LEFT JOIN silver_products p ON p.product_id = i.product_id
    LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
    LEFT JOIN silver_dates d ON d."date" = o.order_date
    LEFT JOIN silver_payments y ON y.order_id = o.order_id
)
SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS rows_written FROM raw_customers
UNION ALL SELECT 'bronze', 'products', count(*) FROM raw_products
UNION ALL SELECT 'bronze', 'dates', count(*) FROM raw_dates
UNION ALL SELECT 'bronze', 'orders', count(*) FROM raw_orders
UNION ALL SELECT 'bronze', 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'bronze', 'payments', count(*) FROM raw_payments
UNION ALL SELECT 'silver', 'customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'dates', count(*) FROM silver_dates
UNION ALL SELECT 'silver', 'orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver', 'order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'silver', 'payments', count(*) FROM silver_payments
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM silver_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM silver_products
UNION ALL SELECT 'gold', 'dim_dates', count(*) FROM silver_dates
UNION ALL SELECT 'gold', 'fact_orders', count(*) FROM fact

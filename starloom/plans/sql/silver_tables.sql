-- The six silver tables over the raw drop tables, written as common table
-- expressions for DuckDB. Queries over silver data start with these.
s_customers_filled AS (
    SELECT coalesce(customer_id, 0) AS customer_id,
           coalesce(customer_name, 'Na') AS customer_name,
           coalesce(email, 'Na') AS email,
           coalesce(join_date, 'Na') AS join_date,
           source_file,
           CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS batch_date
    FROM raw_customers
),
s_customers_kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY batch_date DESC NULLS LAST, customer_name ASC NULLS LAST, email ASC NULLS LAST,
                     join_date ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM s_customers_filled) WHERE rn = 1
),
s_customers_split AS (
    SELECT *, string_split(customer_name, ' ') AS pieces FROM s_customers_kept
),
s_customers_named AS (
    SELECT *,
        array_to_string(list_transform([pieces[1]], lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS first_name,
        CASE WHEN len(pieces) > 1 THEN
            array_to_string(list_transform(pieces[2:], lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') END AS last_name
    FROM s_customers_split
),
silver_customers AS (
    SELECT customer_id, first_name, last_name,
           CASE WHEN last_name IS NULL OR trim(last_name) = '' THEN first_name ELSE first_name || ' ' || last_name END AS full_name,
           lower(email) AS email,
           CASE WHEN regexp_matches(join_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) END AS join_date,
           'customers' AS source_table
    FROM s_customers_named
),
s_products_filled AS (
    SELECT coalesce(product_id, 0) AS product_id,
           coalesce(product_name, 'Na') AS product_name,
           coalesce(category, 'Na') AS category,
           price,
           source_file,
           CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS batch_date
    FROM raw_products
),
silver_products AS (
    SELECT product_id, lower(product_name) AS product_name, lower(category) AS category,
           CAST(price AS DECIMAL(18, 2)) AS price, 'products' AS source_table
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY batch_date DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
                     price ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM s_products_filled) WHERE rn = 1
),
s_dates_filled AS (
    SELECT coalesce(date_id, 0) AS date_id,
           coalesce("date", 'Na') AS date_text,
           coalesce(day_of_week, 'Na') AS day_of_week,
           coalesce("month", 'Na') AS month_name,
           coalesce("year", 0) AS year_value,
           source_file,
           CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS batch_date
    FROM raw_dates
),
silver_dates AS (
    SELECT CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS "date",
           lower(day_of_week) AS day_of_week, lower(month_name) AS "month", CAST(year_value AS INTEGER) AS "year",
           'dates' AS source_table
    FROM (
        SELECT *, row_number() OVER (PARTITION BY date_text
            ORDER BY batch_date DESC NULLS LAST, date_id ASC NULLS LAST, day_of_week ASC NULLS LAST,
                     month_name ASC NULLS LAST, year_value ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM s_dates_filled) WHERE rn = 1
),
s_orders_filled AS (
    SELECT coalesce(order_id, 0) AS order_id,
           coalesce(order_date, 'Na') AS order_date,
           coalesce(customer_id, 0) AS customer_id,
           coalesce(total_amount, 0) AS total_amount,
           source_file,
           CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS batch_date
    FROM raw_orders
),
silver_orders AS (
    SELECT order_id,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
           customer_id, CAST(total_amount AS DECIMAL(18, 2)) AS total_amount, 'orders' AS source_table
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY batch_date DESC NULLS LAST, order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                     total_amount ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM s_orders_filled) WHERE rn = 1
),
s_items_filled AS (
    SELECT coalesce(order_item_id, 0) AS order_item_id,
           coalesce(order_id, 0) AS order_id,
           coalesce(product_id, 0) AS product_id,
           coalesce(quantity, 0) AS quantity,
           coalesce(price, 0) AS price,
           source_file,
           CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS batch_date
    FROM raw_order_items
),
silver_order_items AS (
    SELECT order_item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
           CAST(price AS DECIMAL(18, 2)) AS price,
           CAST(round(CAST(quantity AS DECIMAL(10, 0)) * CAST(price AS DECIMAL(18, 2)), 2) AS DECIMAL(18, 2)) AS item_total,
           'order_items' AS source_table
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id
            ORDER BY batch_date DESC NULLS LAST, order_id ASC NULLS LAST, product_id ASC NULLS LAST,
                     quantity ASC NULLS LAST, price ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM s_items_filled) WHERE rn = 1
),
s_payments_filled AS (
    SELECT coalesce(payment_id, 0) AS payment_id,
           coalesce(order_id, 0) AS order_id,
           coalesce(payment_date, 'Na') AS payment_date,
           coalesce(payment_amount, 0) AS payment_amount,
           source_file,
           CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS batch_date
    FROM raw_payments
),
silver_payments AS (
    SELECT payment_id, order_id,
           CASE WHEN regexp_matches(payment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date,
           CAST(payment_amount AS DECIMAL(18, 2)) AS payment_amount, 'payments' AS source_table
    FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id
            ORDER BY batch_date DESC NULLS LAST, order_id ASC NULLS LAST, payment_date ASC NULLS LAST,
                     payment_amount ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM s_payments_filled) WHERE rn = 1
),
valid_orders AS (
    SELECT * FROM silver_orders WHERE customer_id <> 0 AND total_amount >= 0 AND order_date IS NOT NULL
),
sold_lines AS (
    SELECT i.*, o.order_date FROM silver_order_items i JOIN valid_orders o USING (order_id) WHERE i.quantity > 0
)

-- The conformed products table (without its run timestamp).
SELECT product_id, product_name, category, price, source_table FROM silver_products

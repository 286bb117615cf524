-- The product dimension with renamed columns.
SELECT product_id, product_name, category AS product_category, price AS product_price FROM silver_products

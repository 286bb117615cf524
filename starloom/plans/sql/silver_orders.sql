-- The conformed orders table (without its run timestamp).
SELECT order_id, order_date, customer_id, total_amount, source_table FROM silver_orders

-- The conformed order_items table (without its run timestamp).
SELECT order_item_id, order_id, product_id, quantity, price, item_total, source_table FROM silver_order_items

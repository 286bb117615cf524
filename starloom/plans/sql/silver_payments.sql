-- The conformed payments table (without its run timestamp).
SELECT payment_id, order_id, payment_date, payment_amount, source_table FROM silver_payments

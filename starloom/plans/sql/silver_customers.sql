-- The conformed customers table (without its run timestamp).
SELECT customer_id, first_name, last_name, full_name, email, join_date, source_table FROM silver_customers

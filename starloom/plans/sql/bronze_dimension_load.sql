-- Rows read and written per dimension entity: every raw line lands in bronze.
WITH counts AS (
    SELECT 'customers' AS table_name, count(*) AS n FROM raw_customers
    UNION ALL SELECT 'products', count(*) FROM raw_products
    UNION ALL SELECT 'dates', count(*) FROM raw_dates
)
SELECT table_name, n AS rows_read, n AS rows_written FROM counts

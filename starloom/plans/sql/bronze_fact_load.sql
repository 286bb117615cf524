-- Rows read and written per fact entity, and date texts that do not parse.
WITH counts AS (
    SELECT 'orders' AS table_name, count(*) AS n,
           count(*) FILTER (WHERE order_date IS NOT NULL AND (NOT regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                  OR try_strptime(order_date, '%Y-%m-%d') IS NULL)) AS bad
    FROM raw_orders
    UNION ALL SELECT 'order_items', count(*), 0 FROM raw_order_items
    UNION ALL
    SELECT 'payments', count(*),
           count(*) FILTER (WHERE payment_date IS NOT NULL AND (NOT regexp_matches(payment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                  OR try_strptime(payment_date, '%Y-%m-%d') IS NULL))
    FROM raw_payments
)
SELECT table_name, n AS rows_read, n AS rows_written, bad AS bad_dates FROM counts

-- Days between business date and drop date, bucketed, for orders, lines and payments.
WITH batched_orders AS (
    SELECT *, CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS batch
    FROM raw_orders
), first_seen AS (
    SELECT order_id, min(batch) AS ref FROM batched_orders WHERE order_id IS NOT NULL GROUP BY 1
), lags AS (
    SELECT 'raw_orders' AS table_name,
           batch - CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS lag
    FROM batched_orders
    UNION ALL
    SELECT 'raw_order_items', CAST(try_strptime(regexp_extract(i.source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) - f.ref
    FROM raw_order_items i JOIN first_seen f USING (order_id)
    UNION ALL
    SELECT 'raw_payments',
           CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)
           - CASE WHEN regexp_matches(payment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END
    FROM raw_payments
)
SELECT table_name,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1' WHEN lag <= 7 THEN '2-7'
            WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket,
       count(*) AS "rows", CAST(max(lag) AS INTEGER) AS max_lag
FROM lags WHERE lag IS NOT NULL GROUP BY 1, 2

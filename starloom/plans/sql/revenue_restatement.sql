-- Revenue per order month as of each month end, every report computed anew.
, bounds AS (
    SELECT date_trunc('month', min(batch_date)) AS first, date_trunc('month', max(batch_date)) AS last FROM s_orders_filled
), reports AS (
    SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS report FROM bounds
), known AS (
    SELECT *, row_number() OVER (PARTITION BY report, order_id
        ORDER BY batch_date DESC NULLS LAST, order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                 total_amount ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM reports JOIN s_orders_filled ON batch_date < report + INTERVAL 1 MONTH
), dated AS (
    SELECT report, customer_id, CAST(total_amount AS DECIMAL(18, 2)) AS amount,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day
    FROM known WHERE rn = 1
), stated AS (
    SELECT report, strftime(day, '%Y-%m') AS order_month, count(*) AS orders, sum(amount) AS revenue
    FROM dated WHERE customer_id <> 0 AND amount >= 0 AND day IS NOT NULL GROUP BY 1, 2
), months AS (
    SELECT order_month, min(report) AS first FROM stated GROUP BY 1
), filled AS (
    SELECT r.report, m.order_month, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
    FROM months m JOIN reports r ON r.report >= m.first LEFT JOIN stated s ON s.report = r.report AND s.order_month = m.order_month
)
SELECT strftime(report, '%Y-%m') AS report_month, order_month, orders, CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY report), 0) AS DECIMAL(38, 2)) AS revenue_change
FROM filled

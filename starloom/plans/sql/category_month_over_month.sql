-- Monthly revenue per category with the previous month's revenue and growth.
, lines AS (
    SELECT s.item_total, coalesce(p.category, 'unknown') AS category, strftime(s.order_date, '%Y-%m') AS order_month
    FROM sold_lines s LEFT JOIN silver_products p USING (product_id)
), monthly AS (SELECT category, order_month, sum(item_total) AS revenue FROM lines GROUP BY 1, 2)
SELECT a.category, a.order_month, CAST(a.revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(38, 2)) AS prev_revenue,
       CASE WHEN coalesce(b.revenue, 0) > 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM monthly a LEFT JOIN monthly b
  ON a.category = b.category
 AND CAST(strptime(b.order_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS DATE) = CAST(strptime(a.order_month || '-01', '%Y-%m-%d') AS DATE)

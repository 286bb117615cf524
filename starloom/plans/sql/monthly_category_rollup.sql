-- Revenue and units by month and category with month subtotals and a grand total.
, lines AS (
    SELECT s.item_total, s.quantity, coalesce(p.category, 'unknown') AS category, strftime(s.order_date, '%Y-%m') AS order_month
    FROM sold_lines s LEFT JOIN silver_products p USING (product_id)
)
SELECT CAST(CASE grouping(order_month, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       order_month, category, CAST(sum(item_total) AS DECIMAL(38, 2)) AS revenue, sum(quantity) AS units
FROM lines GROUP BY ROLLUP (order_month, category)

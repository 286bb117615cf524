-- Each valid order's total against the sum of its positive-quantity lines.
, lines AS (
    SELECT order_id, count(*) AS lines, sum(item_total) AS total FROM silver_order_items WHERE quantity > 0 GROUP BY 1
)
SELECT o.order_id, o.total_amount, coalesce(l.lines, 0) AS lines,
       CAST(coalesce(l.total, 0) AS DECIMAL(38, 2)) AS lines_total,
       CAST(o.total_amount - coalesce(l.total, 0) AS DECIMAL(38, 2)) AS difference
FROM valid_orders o LEFT JOIN lines l USING (order_id)

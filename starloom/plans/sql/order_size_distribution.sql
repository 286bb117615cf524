-- Valid orders by their number of positive-quantity lines.
, lines AS (
    SELECT order_id, count(*) AS lines, sum(quantity) AS units FROM silver_order_items WHERE quantity > 0 GROUP BY 1
)
SELECT coalesce(l.lines, 0) AS lines, count(*) AS orders, coalesce(sum(l.units), 0) AS units
FROM valid_orders o LEFT JOIN lines l USING (order_id) GROUP BY 1

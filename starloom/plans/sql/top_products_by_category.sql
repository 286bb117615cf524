-- The ten best-selling products by revenue within each category.
, per_product AS (
    SELECT product_id, sum(item_total) AS revenue, sum(quantity) AS units FROM sold_lines GROUP BY 1
), ranked AS (
    SELECT p.category, pp.product_id, pp.revenue, pp.units,
           CAST(row_number() OVER (PARTITION BY p.category ORDER BY pp.revenue DESC, pp.product_id) AS INTEGER) AS "rank"
    FROM per_product pp JOIN silver_products p USING (product_id)
)
SELECT category, "rank", product_id, CAST(revenue AS DECIMAL(38, 2)) AS revenue, units FROM ranked WHERE "rank" <= 10

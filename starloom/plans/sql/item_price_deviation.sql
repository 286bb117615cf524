-- Paid unit price against list price per product.
, listed AS (SELECT product_id, price AS list_price FROM silver_products WHERE price > 0),
lines AS (
    SELECT s.product_id, l.list_price, s.price, CAST(s.price AS DOUBLE) / CAST(l.list_price AS DOUBLE) AS ratio
    FROM sold_lines s JOIN listed l USING (product_id)
)
SELECT product_id, list_price, count(*) AS lines, avg(ratio) AS avg_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
       count(*) FILTER (WHERE price < list_price) AS below_list
FROM lines GROUP BY 1, 2

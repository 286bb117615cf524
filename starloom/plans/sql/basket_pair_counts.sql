-- Product pairs held together by at least ten valid-order baskets.
, basket AS (SELECT DISTINCT order_id, product_id FROM sold_lines WHERE product_id <> 0),
total AS (SELECT count(DISTINCT order_id) AS n FROM basket)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders, count(*) / any_value(total.n) AS share
FROM basket x JOIN basket y ON x.order_id = y.order_id AND x.product_id < y.product_id, total
GROUP BY 1, 2 HAVING count(*) >= 10

-- Sales of a product in the 28 days before and after each change of its price.
, dated AS (SELECT *, CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS b FROM raw_products WHERE product_id IS NOT NULL),
daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, b ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST, source_file ASC NULLS LAST) AS rn FROM dated
    ) WHERE rn = 1
), walked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1 WHEN product_name IS NOT DISTINCT FROM lag(product_name) OVER w AND category IS NOT DISTINCT FROM lag(category) OVER w AND price IS NOT DISTINCT FROM lag(price) OVER w THEN 0 ELSE 1 END AS changed
    FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY b ASC NULLS FIRST)
), versioned AS (
    SELECT *, sum(changed) OVER (PARTITION BY product_id ORDER BY b ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS version FROM walked
), starts AS (
    SELECT product_id, CAST(version AS INTEGER) AS version, product_name, category, CAST(price AS DECIMAL(18, 2)) AS price, b AS valid_from FROM versioned WHERE changed = 1
)
, priced AS (
    SELECT product_id, valid_from, price, lag(price) OVER (PARTITION BY product_id ORDER BY version) AS old_price FROM starts WHERE price > 0
), sales AS (
    SELECT product_id, order_date, sum(quantity) AS units, sum(item_total) AS revenue FROM sold_lines GROUP BY 1, 2
), span AS (
    SELECT min(order_date) AS first, max(order_date) AS last FROM sales
)
SELECT p.product_id, valid_from AS changed_on, old_price, price AS new_price,
       CAST(coalesce(sum(units) FILTER (order_date < valid_from), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(units) FILTER (order_date >= valid_from), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(revenue) FILTER (order_date < valid_from), 0) AS DECIMAL(38, 2)) AS revenue_before,
       CAST(coalesce(sum(revenue) FILTER (order_date >= valid_from), 0) AS DECIMAL(38, 2)) AS revenue_after,
       coalesce(valid_from - 28 >= any_value(first) AND valid_from + 27 <= any_value(last), false) AS complete
FROM priced p CROSS JOIN span
LEFT JOIN sales s ON s.product_id = p.product_id AND order_date BETWEEN valid_from - 28 AND valid_from + 27
WHERE old_price <> price
GROUP BY p.product_id, valid_from, old_price, price

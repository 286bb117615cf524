-- Versions of each product's name, category and price from its drops.
WITH dated AS (SELECT *, CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS b FROM raw_products WHERE product_id IS NOT NULL),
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
SELECT product_id, version, product_name, category, price, valid_from,
       CAST(lead(valid_from) OVER v - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(version) OVER v IS NULL AS is_current
FROM starts WINDOW v AS (PARTITION BY product_id ORDER BY version)

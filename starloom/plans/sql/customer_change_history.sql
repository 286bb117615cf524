-- Versions of each customer's name, email and join date from its drops.
WITH dated AS (SELECT *, CASE WHEN regexp_matches(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END AS b FROM raw_customers WHERE customer_id IS NOT NULL),
daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, b ORDER BY customer_name ASC NULLS LAST, email ASC NULLS LAST, join_date ASC NULLS LAST, source_file ASC NULLS LAST) AS rn FROM dated
    ) WHERE rn = 1
), walked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1 WHEN customer_name IS NOT DISTINCT FROM lag(customer_name) OVER w AND email IS NOT DISTINCT FROM lag(email) OVER w AND join_date IS NOT DISTINCT FROM lag(join_date) OVER w THEN 0 ELSE 1 END AS changed
    FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY b ASC NULLS FIRST)
), versioned AS (
    SELECT *, sum(changed) OVER (PARTITION BY customer_id ORDER BY b ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS version FROM walked
), starts AS (
    SELECT customer_id, CAST(version AS INTEGER) AS version, customer_name, email, join_date, b AS valid_from FROM versioned WHERE changed = 1
)
SELECT customer_id, version, customer_name, email, join_date, valid_from,
       CAST(lead(valid_from) OVER v - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(version) OVER v IS NULL AS is_current
FROM starts WINDOW v AS (PARTITION BY customer_id ORDER BY version)

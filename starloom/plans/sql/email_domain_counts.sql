-- Silver customers per email domain (text after the last '@').
SELECT CASE WHEN contains(email, '@') THEN regexp_extract(email, '@([^@]*)$', 1) END AS domain, count(*) AS customers
FROM silver_customers GROUP BY 1

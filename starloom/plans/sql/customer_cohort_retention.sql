-- Monthly cohorts by first valid order and how many order again each later month.
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM valid_orders),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT strftime(c.cohort_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, a.m, s.cohort_size

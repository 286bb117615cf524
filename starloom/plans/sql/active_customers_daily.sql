-- Distinct buyers of the trailing 30 days for every day, those gained and lost.
, span AS MATERIALIZED (
  SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM valid_orders
), active AS MATERIALIZED (
  SELECT DISTINCT customer_id, order_date + CAST(k AS INTEGER) AS day
  FROM (SELECT DISTINCT customer_id, order_date FROM valid_orders), range(30) AS r(k)
), changes AS (
  SELECT day, customer_id, 1 AS today, 0 AS yesterday FROM active
  UNION ALL SELECT day + 1, customer_id, 0, 1 FROM active
), per_customer AS (
  SELECT day, customer_id, max(today) AS today, max(yesterday) AS yesterday FROM changes GROUP BY day, customer_id
), days AS (
  SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT day, count(*) FILTER (today = 1) AS active, count(*) FILTER (today = 1 AND yesterday = 0) AS gained,
       count(*) FILTER (today = 0 AND yesterday = 1) AS lost
FROM days LEFT JOIN per_customer USING (day) GROUP BY day

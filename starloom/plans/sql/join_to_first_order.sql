-- Days from sign-up to first valid order by sign-up month.
, firsts AS (SELECT customer_id, min(order_date) AS first_day FROM valid_orders GROUP BY 1),
joined AS (
    SELECT c.join_date, f.first_day - c.join_date AS days
    FROM silver_customers c JOIN firsts f USING (customer_id) WHERE c.join_date IS NOT NULL
)
SELECT strftime(join_date, '%Y-%m') AS join_month, count(*) AS customers, avg(days) AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE days < 0) AS before_join
FROM joined GROUP BY 1

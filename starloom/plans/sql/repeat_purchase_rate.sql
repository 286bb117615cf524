-- Share of customers with a second valid order within 90 days of the first.
, numbered AS (
    SELECT customer_id, order_date, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n
    FROM valid_orders
), pairs AS (
    SELECT customer_id, min(order_date) FILTER (WHERE n = 1) AS first_day, min(order_date) FILTER (WHERE n = 2) AS second_day
    FROM numbered GROUP BY 1
)
SELECT strftime(first_day, '%Y-%m') AS first_month, count(*) AS customers,
       count(*) FILTER (WHERE second_day IS NOT NULL AND second_day - first_day <= 90) AS repeaters,
       count(*) FILTER (WHERE second_day IS NOT NULL AND second_day - first_day <= 90) / count(*) AS rate
FROM pairs GROUP BY 1

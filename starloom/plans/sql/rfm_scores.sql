-- Recency, frequency and monetary scores as of 2024-12-31.
, per_customer AS (
    SELECT customer_id, CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days, count(*) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(38, 2)) AS monetary
    FROM valid_orders GROUP BY 1
), total AS (SELECT count(*) AS n FROM per_customer)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM per_customer, total

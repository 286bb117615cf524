-- Valid orders far from their customer's median total by the median-deviation rule.
, per AS (
    SELECT customer_id, count(*) AS n, median(CAST(total_amount AS DOUBLE)) AS m FROM valid_orders GROUP BY 1 HAVING count(*) >= 5
), dev AS (
    SELECT v.order_id, v.customer_id, v.total_amount, p.m, abs(CAST(v.total_amount AS DOUBLE) - p.m) AS a
    FROM valid_orders v JOIN per p USING (customer_id)
), spread AS (SELECT customer_id, median(a) AS d FROM dev GROUP BY 1)
SELECT order_id, customer_id, total_amount, m AS median_total, a / d AS deviation
FROM dev JOIN spread USING (customer_id) WHERE d > 0 AND a > 5 * d

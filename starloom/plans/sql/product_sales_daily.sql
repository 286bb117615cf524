-- Units, lines and revenue per product per order date.
SELECT product_id, order_date, count(*) AS lines, sum(quantity) AS units, CAST(sum(item_total) AS DECIMAL(38, 2)) AS revenue
FROM sold_lines GROUP BY 1, 2

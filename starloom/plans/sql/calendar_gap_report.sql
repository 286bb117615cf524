-- Order dates without a calendar row, with their order counts.
SELECT order_date, count(*) AS orders FROM silver_orders
WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT "date" FROM silver_dates WHERE "date" IS NOT NULL)
GROUP BY 1

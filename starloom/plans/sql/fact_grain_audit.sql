-- Per order with lines: lines, payments, calendar rows and fact rows.
, lines AS (SELECT order_id, count(*) AS lines FROM silver_order_items GROUP BY 1),
pays AS (SELECT order_id, count(*) AS payments FROM silver_payments GROUP BY 1),
cal AS (SELECT "date" AS order_date, count(*) AS calendar_rows FROM silver_dates WHERE "date" IS NOT NULL GROUP BY 1)
SELECT o.order_id, l.lines, coalesce(p.payments, 0) AS payments, coalesce(c.calendar_rows, 0) AS calendar_rows,
       l.lines * greatest(coalesce(p.payments, 0), 1) * greatest(coalesce(c.calendar_rows, 0), 1) AS fact_rows
FROM silver_orders o JOIN lines l USING (order_id) LEFT JOIN pays p USING (order_id) LEFT JOIN cal c USING (order_date)

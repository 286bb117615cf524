-- Each order line's share of the money received, in whole cents by largest remainder.
, receipts AS (
    SELECT order_id, CAST(sum(payment_amount) * 100 AS HUGEINT) AS paid FROM silver_payments WHERE payment_amount > 0 GROUP BY order_id
), claims AS (
    SELECT i.order_id, order_item_id, paid, CAST(item_total * 100 AS HUGEINT) AS cents,
           CAST(sum(CAST(item_total * 100 AS HUGEINT)) OVER (PARTITION BY i.order_id) AS HUGEINT) AS total
    FROM silver_order_items i JOIN receipts r ON i.order_id = r.order_id WHERE item_total > 0
), shares AS (
    SELECT *, (paid * cents) // total AS share, (paid * cents) % total AS fraction FROM claims
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fraction DESC, order_item_id) AS place,
           paid - sum(share) OVER (PARTITION BY order_id) AS left_over
    FROM shares
)
SELECT i.order_id, i.order_item_id, i.product_id, i.item_total,
       CAST(CAST(coalesce(share + CASE WHEN place <= left_over THEN 1 ELSE 0 END, 0) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(38, 2)) AS received
FROM silver_order_items i LEFT JOIN ranked r ON i.order_item_id = r.order_item_id
UNION ALL
SELECT order_id, NULL, NULL, NULL, CAST(CAST(paid AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(38, 2))
FROM receipts WHERE order_id NOT IN (SELECT order_id FROM silver_order_items WHERE item_total > 0)

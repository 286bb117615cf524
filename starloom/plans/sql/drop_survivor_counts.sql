-- Per order drop: raw lines and surviving silver orders that came from it.
, survivors AS (
    SELECT source_file, count(*) AS survivors FROM (
        SELECT source_file, row_number() OVER (PARTITION BY order_id
            ORDER BY batch_date DESC NULLS LAST, order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                     total_amount ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM s_orders_filled) WHERE rn = 1 GROUP BY 1
), lines AS (SELECT source_file, count(*) AS "rows" FROM raw_orders GROUP BY 1)
SELECT l.source_file, l."rows", coalesce(s.survivors, 0) AS survivors FROM lines l LEFT JOIN survivors s USING (source_file)

-- Lines written into each order drop.
SELECT source_file, count(*) AS "rows" FROM raw_orders GROUP BY source_file

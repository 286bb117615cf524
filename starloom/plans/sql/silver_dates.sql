-- The conformed dates table (without its run timestamp).
SELECT "date", day_of_week, "month", "year", source_table FROM silver_dates

-- The date dimension; month_number holds the lower-case month name.
SELECT "date" AS date_key, day_of_week, "month" AS month_number, "year" AS year_number FROM silver_dates

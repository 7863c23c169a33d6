-- Exact lower median year of all records.
SELECT CAST(trunc(quantile_disc(year, 0.5)) AS INTEGER) AS median_year
FROM film_records WHERE year IS NOT NULL AND NOT isnan(year)

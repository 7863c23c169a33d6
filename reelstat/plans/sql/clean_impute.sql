-- Imputing film table: records with genres, missing years set to the exact lower median.
WITH med AS (
  SELECT CAST(trunc(quantile_disc(year, 0.5)) AS INTEGER) AS m
  FROM film_records WHERE year IS NOT NULL AND NOT isnan(year)
), imputed AS (
  SELECT src_order, movie_id, title,
         CASE WHEN year IS NULL OR isnan(year) THEN (SELECT m FROM med)
              ELSE CAST(trunc(year) AS INTEGER) END AS year,
         rating_score, rating_count, collect_count, genres, countries, directors, summary
  FROM film_records WHERE genres IS NOT NULL
)
SELECT * FROM imputed

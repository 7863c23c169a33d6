-- One wide row of rating and year statistics after imputing.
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
SELECT CASE WHEN bool_or(isnan(rating_score)) THEN 'NaN'::DOUBLE ELSE CAST(sum(CAST(round(CASE WHEN NOT isnan(rating_score) THEN rating_score END * 10) AS HUGEINT)) AS DOUBLE) / (count(CASE WHEN NOT isnan(rating_score) THEN rating_score END) * 10)::DOUBLE END AS rating_score_mean,
       CAST(sum(CAST(year AS HUGEINT)) AS DOUBLE) / (count(year) * 1)::DOUBLE AS year_mean,
       CASE WHEN bool_or(isnan(rating_score)) THEN 'NaN'::DOUBLE ELSE CASE WHEN count(CASE WHEN NOT isnan(rating_score) THEN rating_score END) > 1 THEN sqrt(CAST(count(CASE WHEN NOT isnan(rating_score) THEN rating_score END)::HUGEINT * sum(CAST(round(CASE WHEN NOT isnan(rating_score) THEN rating_score END * 10) AS HUGEINT) * CAST(round(CASE WHEN NOT isnan(rating_score) THEN rating_score END * 10) AS HUGEINT)) - sum(CAST(round(CASE WHEN NOT isnan(rating_score) THEN rating_score END * 10) AS HUGEINT)) * sum(CAST(round(CASE WHEN NOT isnan(rating_score) THEN rating_score END * 10) AS HUGEINT)) AS DOUBLE) / (count(CASE WHEN NOT isnan(rating_score) THEN rating_score END)::DOUBLE * (count(CASE WHEN NOT isnan(rating_score) THEN rating_score END) - 1)::DOUBLE)) / 10.0 END END AS rating_score_std,
       CASE WHEN count(year) > 1 THEN sqrt(CAST(count(year)::HUGEINT * sum(CAST(year AS HUGEINT) * CAST(year AS HUGEINT)) - sum(CAST(year AS HUGEINT)) * sum(CAST(year AS HUGEINT)) AS DOUBLE) / (count(year)::DOUBLE * (count(year) - 1)::DOUBLE)) / 1.0 END AS year_std,
       min(rating_score) AS rating_score_min, min(year) AS year_min,
       max(rating_score) AS rating_score_max, max(year) AS year_max
FROM imputed

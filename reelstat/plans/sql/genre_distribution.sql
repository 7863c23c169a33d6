-- Count and mean rating of every raw genre token of the imputing table.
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
SELECT genre, count(*) AS movie_count,
       CASE WHEN bool_or(isnan(rating_score)) THEN 'NaN'::DOUBLE
       WHEN count(rating_score) = 0 THEN NULL
       ELSE ((20 * sum(CAST(round(CASE WHEN NOT isnan(rating_score) THEN rating_score END * 10) AS BIGINT))
              + count(rating_score)) // (2 * count(rating_score)))::DOUBLE / 100 END AS avg_rating
FROM (SELECT rating_score, unnest(string_split(genres, '/')) AS genre FROM imputed)
GROUP BY genre ORDER BY movie_count DESC, genre

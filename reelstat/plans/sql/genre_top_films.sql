-- Three best-rated records of each raw genre token.
WITH med AS (
  SELECT CAST(trunc(quantile_disc(year, 0.5)) AS INTEGER) AS m
  FROM film_records WHERE year IS NOT NULL AND NOT isnan(year)
), imputed AS (
  SELECT src_order, movie_id, title,
         CASE WHEN year IS NULL OR isnan(year) THEN (SELECT m FROM med)
              ELSE CAST(trunc(year) AS INTEGER) END AS year,
         rating_score, rating_count, collect_count, genres, countries, directors, summary
  FROM film_records WHERE genres IS NOT NULL
), tokens AS (
  SELECT src_order, title, rating_score, year, unnest(string_split(genres, '/')) AS genre
  FROM imputed
), ranked AS (
  SELECT genre, title, rating_score, year,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC NULLS LAST,
              year DESC NULLS LAST, title ASC NULLS LAST, src_order) AS INTEGER) AS rank
  FROM tokens
)
SELECT * FROM ranked WHERE rank <= 3 ORDER BY genre, rank

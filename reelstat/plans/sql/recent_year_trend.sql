-- Counts, mean rating and votes of the latest twenty years from 1980 on.
WITH first_copy AS (
  SELECT * FROM film_records
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1
), strict AS (
  SELECT movie_id, title, CAST(trunc(year) AS INTEGER) AS year, rating_score,
         rating_count, collect_count,
         coalesce(genres, '未知类型') AS genres,
         coalesce(countries, '未知国家') AS countries,
         coalesce(directors, '未知导演') AS directors,
         coalesce(summary, '暂无简介') AS summary
  FROM first_copy
  WHERE year IS NOT NULL AND NOT isnan(year)
    AND rating_score IS NOT NULL AND NOT isnan(rating_score)
)
SELECT year, count(*) AS movie_count, ((20 * sum(CAST(round(rating_score * 10) AS BIGINT)) + count(rating_score)) // (2 * count(rating_score)))::DOUBLE / 100 AS avg_rating,
       CAST(sum(rating_count) AS BIGINT) AS total_rating_count
FROM strict WHERE year >= 1980 GROUP BY year ORDER BY year DESC LIMIT 20

-- Strict film table: first copy per film, year and rating known, unknown text filled.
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
SELECT movie_id, title, year, rating_score, rating_count, collect_count,
       genres, countries, directors, summary
FROM strict

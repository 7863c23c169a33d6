-- Best-rated directors with at least five film rows.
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
), director_rows AS (
  SELECT movie_id, rating_score, rating_count, director
  FROM (SELECT *, trim(unnest(string_split(directors, '/')), ' ') AS director FROM strict)
  WHERE director NOT IN ('', '未知导演')
), stats AS (
  SELECT director, count(*) AS movie_count, ((20 * sum(CAST(round(rating_score * 10) AS BIGINT)) + count(rating_score)) // (2 * count(rating_score)))::DOUBLE / 100 AS avg_rating,
         CAST(sum(rating_count) AS BIGINT) AS total_rating_count
  FROM director_rows GROUP BY director
)
SELECT * FROM stats WHERE movie_count >= 5
ORDER BY avg_rating DESC, total_rating_count DESC NULLS LAST, director LIMIT 10

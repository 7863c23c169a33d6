-- Three most frequent genres of each decade.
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
), genre_rows AS (
  SELECT movie_id, title, year, rating_score, rating_count, collect_count, genre
  FROM (SELECT *, trim(unnest(string_split(genres, '/')), ' ') AS genre FROM strict)
  WHERE genre NOT IN ('', '未知类型', '????')
), stats AS (
  SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade, genre, count(*) AS movie_count,
         ((20 * sum(CAST(round(rating_score * 10) AS BIGINT)) + count(rating_score)) // (2 * count(rating_score)))::DOUBLE / 100 AS avg_rating
  FROM genre_rows GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY movie_count DESC, genre) AS INTEGER) AS rn
  FROM stats
)
SELECT * FROM ranked WHERE rn <= 3 ORDER BY decade DESC, rn

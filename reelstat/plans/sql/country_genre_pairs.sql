-- Every country and genre pair of each strict film.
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
), countries_rows AS (
  SELECT movie_id, genres, trim(unnest(string_split(countries, '/')), ' ') AS country FROM strict
)
SELECT movie_id, country, genre
FROM (SELECT movie_id, country, trim(unnest(string_split(genres, '/')), ' ') AS genre
      FROM countries_rows WHERE country <> '')
WHERE genre NOT IN ('', '未知类型', '????')

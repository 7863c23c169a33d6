-- Top 20 country-genre cells by lift, shares and lift rounded half up exactly.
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
), pairs AS (
  SELECT movie_id, country, genre
  FROM (SELECT movie_id, country, trim(unnest(string_split(genres, '/')), ' ') AS genre
        FROM countries_rows WHERE country <> '')
  WHERE genre NOT IN ('', '未知类型', '????')
), cells AS (
  SELECT country, genre, count(DISTINCT movie_id) AS cnt FROM pairs
  WHERE movie_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT movie_id) > 0
), totals AS (
  SELECT *, sum(cnt) OVER (PARTITION BY country) AS country_cnt,
         sum(cnt) OVER (PARTITION BY genre) AS genre_cnt, sum(cnt) OVER () AS total_cnt
  FROM cells
), kept AS (
  SELECT * FROM totals WHERE country_cnt >= 500 AND genre_cnt >= 300 AND cnt >= 50
)
SELECT country, genre, cnt,
       ((20000 * cnt + country_cnt) // (2 * country_cnt))::DOUBLE / 10000 AS country_share,
       ((20000 * genre_cnt + total_cnt) // (2 * total_cnt))::DOUBLE / 10000 AS global_share,
       ((200 * cnt::HUGEINT * total_cnt + country_cnt::HUGEINT * genre_cnt)
         // (2 * country_cnt::HUGEINT * genre_cnt))::DOUBLE / 100 AS lift
FROM kept ORDER BY lift DESC, country, genre LIMIT 20

-- Top 20 country-genre cells by unrounded lift, Unicode trimming, totals kept.
WITH first_copy AS (
  SELECT * FROM film_records
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1
), films AS (
  SELECT movie_id, coalesce(genres, '未知类型') AS genres, coalesce(countries, '未知国家') AS countries
  FROM first_copy
  WHERE year IS NOT NULL AND NOT isnan(year)
    AND rating_score IS NOT NULL AND NOT isnan(rating_score)
), countries_rows AS (
  SELECT movie_id, genres,
         regexp_replace(unnest(string_split(countries, '/')),
           '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS country
  FROM films
), pairs AS (
  SELECT movie_id, country, genre
  FROM (SELECT movie_id, country,
               regexp_replace(unnest(string_split(genres, '/')),
                 '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre
        FROM countries_rows WHERE country <> '')
  WHERE genre NOT IN ('', '未知类型', '????')
), cells AS (
  SELECT country, genre, count(DISTINCT movie_id) AS cnt FROM pairs
  WHERE movie_id IS NOT NULL GROUP BY 1, 2
), totals AS (
  SELECT *, sum(cnt) OVER (PARTITION BY country) AS country_cnt,
         sum(cnt) OVER (PARTITION BY genre) AS genre_cnt, sum(cnt) OVER () AS total_cnt
  FROM cells
)
SELECT country, genre, cnt, CAST(country_cnt AS BIGINT) AS country_cnt,
       CAST(genre_cnt AS BIGINT) AS genre_cnt,
       cnt::DOUBLE / country_cnt AS country_share, genre_cnt::DOUBLE / total_cnt AS global_share,
       (cnt::DOUBLE / country_cnt) / (genre_cnt::DOUBLE / total_cnt) AS lift
FROM totals WHERE country_cnt >= 500 AND genre_cnt >= 300 AND cnt >= 50
ORDER BY lift DESC, country, genre LIMIT 20

-- Films by country, genre and decade with all subtotals; NULL means all.
WITH first_copy AS (
  SELECT * FROM film_records
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1
), strict AS (
  SELECT * FROM first_copy
  WHERE movie_id IS NOT NULL AND year IS NOT NULL AND NOT isnan(year)
    AND rating_score IS NOT NULL AND NOT isnan(rating_score)
), films AS (
  SELECT movie_id, CAST(floor(trunc(year) / 10) * 10 AS BIGINT) AS decade, rating_count,
         CAST(round(rating_score * 10) AS BIGINT) AS tenths,
         list_distinct(list_filter(list_transform(string_split(coalesce(coalesce(countries, '未知国家'), ''), '/'), lambda x: trim(x, ' ')), lambda x: x NOT IN (''))) AS c,
         list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '/'), lambda x: trim(x, ' ')), lambda x: x NOT IN ('', '未知类型', '????'))) AS g
  FROM strict
), cells AS (
  SELECT unnest(list_append(c, NULL)) AS country, g, decade, tenths, rating_count FROM films
), marked AS (
  SELECT country, unnest(list_append(g, NULL)) AS genre, decade, tenths, rating_count FROM cells
), spread AS (
  SELECT country, genre, unnest([decade, NULL]) AS decade, tenths, rating_count FROM marked
)
SELECT country, genre, decade, count(*) AS film_count,
       CAST((20 * sum(tenths) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_rating,
       CAST(sum(rating_count) AS BIGINT) AS total_rating_count
FROM spread GROUP BY country, genre, decade

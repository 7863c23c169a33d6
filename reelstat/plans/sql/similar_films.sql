-- The ten films most like each film: shared traits divided by all traits of the two.
WITH first_copy AS (
  SELECT * FROM film_records
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1
), strict AS (
  SELECT * FROM first_copy
  WHERE movie_id IS NOT NULL AND year IS NOT NULL AND NOT isnan(year)
    AND rating_score IS NOT NULL AND NOT isnan(rating_score)
), films AS (
  SELECT movie_id, title, rating_count,
         list_transform(list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '/'), lambda x: trim(x, ' ')), lambda x: x NOT IN ('', '未知类型', '????'))), lambda x: 'g' || x)
         || list_transform(list_distinct(list_filter(list_transform(string_split(coalesce(countries, ''), '/'), lambda x: trim(x, ' ')), lambda x: x NOT IN ('', '未知国家'))), lambda x: 'c' || x)
         || list_transform(list_distinct(list_filter(list_transform(string_split(coalesce(directors, ''), '/'), lambda x: trim(x, ' ')), lambda x: x NOT IN ('', '未知导演'))), lambda x: 'd' || x) AS traits
  FROM strict
), single AS (
  SELECT movie_id, title, rating_count, len(traits) AS size, unnest(traits) AS trait FROM films
), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, b.title AS similar_title, b.rating_count,
         count(*) / (a.size + b.size - count(*)) AS similarity
  FROM single a JOIN single b ON a.trait = b.trait AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, a.size, b.movie_id, b.size, b.title, b.rating_count
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id
                               ORDER BY similarity DESC, rating_count DESC NULLS LAST, similar_id) AS INTEGER) AS rank,
       similar_id, similar_title, similarity
FROM pairs QUALIFY rank <= 10

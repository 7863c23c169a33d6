-- Pairs of Han characters most over-represented in the synopses of each genre.
WITH first_copy AS (
  SELECT * FROM film_records
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1
), strict AS (
  SELECT * FROM first_copy
  WHERE movie_id IS NOT NULL AND year IS NOT NULL AND NOT isnan(year)
    AND rating_score IS NOT NULL AND NOT isnan(rating_score)
), runs AS (
  SELECT list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '/'), lambda x: trim(x, ' ')), lambda x: x NOT IN ('', '未知类型', '????'))) AS g,
         regexp_extract_all(CASE WHEN summary <> '暂无简介' THEN summary END, '\p{Han}{2,}') AS runs
  FROM strict
), films AS (
  SELECT g, list_distinct(flatten(list_transform(runs, lambda r:
           list_transform(range(1, length(r)), lambda i: substring(r, i, 2))))) AS t
  FROM runs WHERE len(g) > 0 AND len(runs) > 0
), by_genre AS (
  SELECT genre, count(*) AS n FROM (SELECT unnest(g) AS genre FROM films) GROUP BY genre
), by_term AS (
  SELECT term, count(*) AS n FROM (SELECT unnest(t) AS term FROM films) GROUP BY term
), cells AS (
  SELECT genre, term, count(*) AS film_count
  FROM (SELECT genre, unnest(t) AS term FROM (SELECT unnest(g) AS genre, t FROM films))
  GROUP BY genre, term HAVING count(*) >= 50
), lifted AS (
  SELECT c.genre, c.term, c.film_count,
         CAST((200 * c.film_count * (SELECT count(*) FROM films) + g.n * t.n) // (2 * g.n * t.n) AS DOUBLE) / 100 AS lift
  FROM cells c JOIN by_genre g USING (genre) JOIN by_term t USING (term)
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY lift DESC, film_count DESC, term) AS INTEGER) AS rank,
       term, film_count, lift
FROM lifted QUALIFY rank <= 10

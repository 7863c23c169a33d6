-- Mean rating of each director's films per genre, beside that of all films of the genre.
WITH first_copy AS (
  SELECT * FROM film_records
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1
), strict AS (
  SELECT movie_id, round(rating_score * 10)::BIGINT AS tenths, genres, directors
  FROM first_copy
  WHERE movie_id IS NOT NULL AND year IS NOT NULL AND NOT isnan(year)
    AND rating_score IS NOT NULL AND NOT isnan(rating_score)
), in_genre AS (
  SELECT DISTINCT movie_id, tenths, genre
  FROM (SELECT movie_id, tenths, trim(unnest(string_split(genres, '/')), ' ') AS genre FROM strict)
  WHERE genre NOT IN ('', '未知类型', '????')
), directed AS (
  SELECT DISTINCT movie_id, director
  FROM (SELECT movie_id, trim(unnest(string_split(directors, '/')), ' ') AS director FROM strict)
  WHERE director NOT IN ('', '未知导演')
), genre_means AS (
  SELECT genre, (20 * sum(tenths) + count(*)) // (2 * count(*)) AS mean FROM in_genre GROUP BY genre
), pairs AS (
  SELECT director, genre, count(*) AS film_count, (20 * sum(tenths) + count(*)) // (2 * count(*)) AS mean
  FROM directed JOIN in_genre USING (movie_id) GROUP BY director, genre
)
SELECT director, genre, film_count, pairs.mean::DOUBLE / 100 AS avg_rating,
       genre_means.mean::DOUBLE / 100 AS genre_avg_rating,
       (pairs.mean - genre_means.mean)::DOUBLE / 100 AS rating_gap
FROM pairs JOIN genre_means USING (genre) WHERE film_count >= 5

-- Top 15 films by vote-weighted rating with the exact prior, rounded exactly.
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
), rated AS (SELECT * FROM strict WHERE rating_count > 0), prior AS (
  SELECT sum(CAST(round(rating_score * 10) AS HUGEINT)) AS s, count(*)::HUGEINT AS n,
         CAST(quantile_disc(rating_count, 0.75) AS HUGEINT) AS m
  FROM rated
), scored AS (
  SELECT movie_id, title, year, rating_score, rating_count, CAST(m AS BIGINT) AS prior_votes,
         (2000 * (rating_count::HUGEINT * CAST(round(rating_score * 10) AS HUGEINT) * n + m * s)
          + 10 * n * (rating_count + m)) // (20 * n * (rating_count + m)) AS thousandths
  FROM rated, prior
)
SELECT movie_id, title, year, rating_score, rating_count,
       thousandths::DOUBLE / 1000 AS weighted_score, prior_votes
FROM scored ORDER BY weighted_score DESC, movie_id ASC NULLS FIRST LIMIT 15

-- Unrounded vote-weighted score of every rated strict film, exact prior.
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
  SELECT CAST(sum(CAST(round(rating_score * 10) AS HUGEINT)) AS DOUBLE) / (count(rating_score) * 10)::DOUBLE AS c,
         CAST(quantile_disc(rating_count, 0.75) AS BIGINT) AS m FROM rated
)
SELECT movie_id, title, rating_score, rating_count,
       rating_count::DOUBLE / (rating_count + m) * rating_score
         + m::DOUBLE / (rating_count + m) * c AS weighted_score,
       c AS prior_mean, m AS prior_votes
FROM rated, prior

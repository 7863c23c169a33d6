-- Mean, stddev, min and max of the four numbers of the strict table; means and deviations
-- from exact integer moments of the fixed-decimal values.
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
)
SELECT 'mean' AS summary, CAST(sum(CAST(year AS HUGEINT)) AS DOUBLE) / (count(year) * 1)::DOUBLE AS year, CAST(sum(CAST(round(rating_score * 10) AS HUGEINT)) AS DOUBLE) / (count(rating_score) * 10)::DOUBLE AS rating_score, CAST(sum(CAST(rating_count AS HUGEINT)) AS DOUBLE) / (count(rating_count) * 1)::DOUBLE AS rating_count, CAST(sum(CAST(collect_count AS HUGEINT)) AS DOUBLE) / (count(collect_count) * 1)::DOUBLE AS collect_count FROM strict
UNION ALL
SELECT 'stddev', CASE WHEN count(year) > 1 THEN sqrt(CAST(count(year)::HUGEINT * sum(CAST(year AS HUGEINT) * CAST(year AS HUGEINT)) - sum(CAST(year AS HUGEINT)) * sum(CAST(year AS HUGEINT)) AS DOUBLE) / (count(year)::DOUBLE * (count(year) - 1)::DOUBLE)) / 1.0 END, CASE WHEN count(rating_score) > 1 THEN sqrt(CAST(count(rating_score)::HUGEINT * sum(CAST(round(rating_score * 10) AS HUGEINT) * CAST(round(rating_score * 10) AS HUGEINT)) - sum(CAST(round(rating_score * 10) AS HUGEINT)) * sum(CAST(round(rating_score * 10) AS HUGEINT)) AS DOUBLE) / (count(rating_score)::DOUBLE * (count(rating_score) - 1)::DOUBLE)) / 10.0 END, CASE WHEN count(rating_count) > 1 THEN sqrt(CAST(count(rating_count)::HUGEINT * sum(CAST(rating_count AS HUGEINT) * CAST(rating_count AS HUGEINT)) - sum(CAST(rating_count AS HUGEINT)) * sum(CAST(rating_count AS HUGEINT)) AS DOUBLE) / (count(rating_count)::DOUBLE * (count(rating_count) - 1)::DOUBLE)) / 1.0 END, CASE WHEN count(collect_count) > 1 THEN sqrt(CAST(count(collect_count)::HUGEINT * sum(CAST(collect_count AS HUGEINT) * CAST(collect_count AS HUGEINT)) - sum(CAST(collect_count AS HUGEINT)) * sum(CAST(collect_count AS HUGEINT)) AS DOUBLE) / (count(collect_count)::DOUBLE * (count(collect_count) - 1)::DOUBLE)) / 1.0 END FROM strict
UNION ALL
SELECT 'min', min(year)::DOUBLE, min(rating_score), min(rating_count)::DOUBLE, min(collect_count)::DOUBLE FROM strict
UNION ALL
SELECT 'max', max(year)::DOUBLE, max(rating_score), max(rating_count)::DOUBLE, max(collect_count)::DOUBLE FROM strict

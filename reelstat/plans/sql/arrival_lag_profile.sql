-- Log lines per arrival-lag class.
WITH lags AS (
  SELECT (epoch_us(received_at) - epoch_us(hit_at)) / 1e6 AS lag_s FROM visit_hits
), classed AS (
  SELECT CASE WHEN lag_s >= 86400 THEN '1 day or more' WHEN lag_s >= 3600 THEN '1 h to 1 day'
              WHEN lag_s >= 60 THEN '1 min to 1 h' WHEN lag_s >= 1 THEN '1 s to 1 min'
              ELSE 'under 1 s' END AS lag_class,
         CASE WHEN lag_s >= 86400 THEN 86400 WHEN lag_s >= 3600 THEN 3600
              WHEN lag_s >= 60 THEN 60 WHEN lag_s >= 1 THEN 1 ELSE 0 END AS from_seconds,
         lag_s
  FROM lags
), counts AS (
  SELECT lag_class, CAST(from_seconds AS BIGINT) AS from_seconds, count(*) AS lines,
         max(lag_s) AS max_lag_seconds
  FROM classed GROUP BY 1, 2
)
SELECT lag_class, from_seconds, lines, lines::DOUBLE / sum(lines) OVER () AS share, max_lag_seconds
FROM counts ORDER BY from_seconds

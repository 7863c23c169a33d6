-- Visits per day of service and the running total.
WITH visits AS (
  SELECT hit_id, min(hit_at) AS hit_at FROM visit_hits
  WHERE route = '/api/counter' AND status = 200 GROUP BY hit_id
), daily AS (
  SELECT CAST(hit_at AS DATE) AS day, count(*) AS visits FROM visits GROUP BY 1
)
SELECT day, visits, CAST(sum(visits) OVER (ORDER BY day) AS BIGINT) AS running_visits
FROM daily ORDER BY day

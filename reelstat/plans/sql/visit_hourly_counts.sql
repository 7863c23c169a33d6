-- Visits per hour of service.
WITH visits AS (
  SELECT hit_id, min(hit_at) AS hit_at FROM visit_hits
  WHERE route = '/api/counter' AND status = 200 GROUP BY hit_id
)
SELECT date_trunc('hour', hit_at) AS hour, count(*) AS visits FROM visits GROUP BY 1 ORDER BY 1

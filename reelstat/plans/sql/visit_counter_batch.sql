-- Distinct successful visit-counter requests in the whole log.
SELECT count(DISTINCT hit_id) AS visit_count FROM visit_hits
WHERE route = '/api/counter' AND status = 200

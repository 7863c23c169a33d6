-- Running visit count after the whole log has streamed through: the batch count.
SELECT count(DISTINCT hit_id) AS visit_count FROM visit_hits
WHERE route = '/api/counter' AND status = 200

-- Earliest record of each film key, whole.
SELECT * FROM film_records
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1

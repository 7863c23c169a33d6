-- Record counts before and after imputing cleaning.
SELECT count(*) AS rows_before, count(genres) AS rows_after,
       count(*) - count(genres) AS rows_removed
FROM film_records

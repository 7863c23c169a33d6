-- The first five records in export order.
SELECT movie_id, title, year, rating_score, genres, countries
FROM film_records ORDER BY src_order LIMIT 5

-- Missing values per raw column, blanks counting as missing.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE src_order IS NULL) AS m1,
  count(*) FILTER (WHERE movie_id IS NULL) AS m2,
  count(*) FILTER (WHERE title IS NULL OR trim(title, ' ') = '') AS m3,
  count(*) FILTER (WHERE year IS NULL) AS m4,
  count(*) FILTER (WHERE rating_score IS NULL) AS m5,
  count(*) FILTER (WHERE rating_count IS NULL) AS m6,
  count(*) FILTER (WHERE collect_count IS NULL) AS m7,
  count(*) FILTER (WHERE genres IS NULL OR trim(genres, ' ') = '') AS m8,
  count(*) FILTER (WHERE countries IS NULL OR trim(countries, ' ') = '') AS m9,
  count(*) FILTER (WHERE directors IS NULL OR trim(directors, ' ') = '') AS m10,
  count(*) FILTER (WHERE summary IS NULL OR trim(summary, ' ') = '') AS m11
  FROM film_records)
SELECT field, missing_count, CASE WHEN n > 0 THEN missing_count::DOUBLE / n END AS missing_ratio
FROM t, LATERAL (VALUES ('src_order', m1), ('movie_id', m2), ('title', m3), ('year', m4),
  ('rating_score', m5), ('rating_count', m6), ('collect_count', m7), ('genres', m8),
  ('countries', m9), ('directors', m10), ('summary', m11)) v(field, missing_count)

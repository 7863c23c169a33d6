-- Missing values per raw column, only NULL or empty text counting, as a percentage string.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE src_order IS NULL) AS m1,
  count(*) FILTER (WHERE movie_id IS NULL) AS m2,
  count(*) FILTER (WHERE title IS NULL OR title = '') AS m3,
  count(*) FILTER (WHERE year IS NULL) AS m4,
  count(*) FILTER (WHERE rating_score IS NULL) AS m5,
  count(*) FILTER (WHERE rating_count IS NULL) AS m6,
  count(*) FILTER (WHERE collect_count IS NULL) AS m7,
  count(*) FILTER (WHERE genres IS NULL OR genres = '') AS m8,
  count(*) FILTER (WHERE countries IS NULL OR countries = '') AS m9,
  count(*) FILTER (WHERE directors IS NULL OR directors = '') AS m10,
  count(*) FILTER (WHERE summary IS NULL OR summary = '') AS m11
  FROM film_records), p AS (
SELECT field, missing_count, n, (20000 * missing_count + n) // (2 * n) AS hundredths
FROM t, LATERAL (VALUES ('src_order', m1), ('movie_id', m2), ('title', m3), ('year', m4),
  ('rating_score', m5), ('rating_count', m6), ('collect_count', m7), ('genres', m8),
  ('countries', m9), ('directors', m10), ('summary', m11)) v(field, missing_count))
SELECT field, missing_count,
       CASE WHEN n > 0 THEN printf('%d.%02d%%', hundredths // 100, hundredths % 100) END AS missing_pct
FROM p

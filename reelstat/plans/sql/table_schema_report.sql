-- Columns of the raw film table.
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS field,
       CASE lower(column_type) WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int'
            ELSE lower(column_type) END AS type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE film_records)

WITH key_values AS (
  SELECT 'fact_movies' AS table_name, 'primary' AS key_kind, movie_id::VARCHAR AS key_value FROM fact_movies
  UNION ALL SELECT dimension, 'primary', member_id::VARCHAR FROM @members JOIN @table_names USING (field)
  UNION ALL SELECT dimension, 'natural', member_name FROM @members JOIN @table_names USING (field)
  UNION ALL SELECT bridge, 'primary', movie_id || ' ' || member_id FROM @links JOIN @table_names USING (field)
), checks AS (
  SELECT 'fact_movies' AS table_name, 'primary' AS key_kind
  UNION ALL SELECT dimension, unnest(['primary', 'natural']) FROM @table_names
  UNION ALL SELECT bridge, 'primary' FROM @table_names WHERE bridge <> 'bridge_movie_language'
), counted AS (
  SELECT *, count(key_value) OVER (PARTITION BY table_name, key_kind, key_value) AS copies FROM key_values
)
SELECT table_name, key_kind, count(copies) AS row_count, row_count - count(key_value) AS null_rows,
       count(DISTINCT key_value) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (copies > 1) AS repeated_rows,
       null_rows + repeated_keys = 0 AS success
FROM checks LEFT JOIN counted USING (table_name, key_kind) GROUP BY table_name, key_kind

WITH kept AS (
  SELECT field, member_id, min(member_id) OVER (PARTITION BY field, member_name) AS kept_id FROM @members
), stored AS (
  SELECT *, kept_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM fact_movies) AS orphan
  FROM @links LEFT JOIN kept USING (field, member_id)
), before AS (
  SELECT field, movie_id, member_id, kept_id, orphan, count(*) AS stored_rows FROM stored GROUP BY ALL
), after AS (
  SELECT DISTINCT field, movie_id, kept_id AS member_id, 1::BIGINT AS kept_rows FROM stored WHERE NOT orphan
)
SELECT bridge AS table_name, movie_id, member_id,
       CASE WHEN orphan THEN 'orphan' WHEN kept_id <> member_id THEN 'merged'
            WHEN stored_rows IS NULL THEN 'moved_here' ELSE 'repeated' END AS reason,
       coalesce(stored_rows, 0) AS rows_before, coalesce(kept_rows, 0) AS rows_after
FROM before FULL JOIN after USING (field, movie_id, member_id) JOIN @table_names USING (field) WHERE rows_before <> rows_after
UNION ALL
SELECT dimension, NULL, member_id, 'merged', 1, 0 FROM kept JOIN @table_names USING (field) WHERE kept_id <> member_id

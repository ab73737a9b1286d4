WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, id ORDER BY run_ts, row_id) = 1 AS is_kept
  FROM @typed(raw_movies) WHERE id IS NOT NULL
), movies AS (
  SELECT snapshot_date, column_name, bool_or(is_kept AND cell IS NULL) AS is_null, count(cell) > 0 AS was_known
  FROM (SELECT snapshot_date, id, is_kept, COLUMNS(* EXCLUDE (snapshot_date, id, is_kept))::VARCHAR FROM copies)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (@attributes))
  GROUP BY snapshot_date, id, column_name
)
SELECT snapshot_date, column_name, count(*) AS movies, count(*) FILTER (is_null) AS null_values,
       count(*) FILTER (is_null AND was_known) AS lost_values
FROM movies GROUP BY ALL

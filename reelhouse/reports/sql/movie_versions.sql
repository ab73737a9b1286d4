WITH starts AS (
  SELECT *, (title, status, original_language, release_date, revenue, budget) AS tracked FROM @daily
  QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY snapshot_date)
)
SELECT id AS movie_id, row_number() OVER by_day::INTEGER AS version_no, title, status, original_language, release_date,
       revenue, budget, snapshot_date AS valid_from, lead(snapshot_date) OVER by_day AS valid_to
FROM starts WINDOW by_day AS (PARTITION BY id ORDER BY snapshot_date)

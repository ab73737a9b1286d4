WITH starts AS (
  FROM @daily WHERE status IS NOT NULL QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY snapshot_date)
), moves AS (
  SELECT id, lag(status) OVER by_day AS from_status, status AS to_status, snapshot_date - lag(snapshot_date) OVER by_day AS stay
  FROM starts WINDOW by_day AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS movies, avg(stay) AS mean_stay_days
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL

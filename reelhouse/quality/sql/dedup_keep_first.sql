WITH keyed AS (
  SELECT run_ts::DATE AS ingest_date, @whole(id) AS id, run_ts, row_id, [@attributes] AS content FROM raw_movies
), compared AS (
  SELECT *, first_value(row_id) OVER arrival AS kept_row_id, content IS DISTINCT FROM first_value(content) OVER arrival AS differs
  FROM keyed WINDOW arrival AS (PARTITION BY ingest_date, id ORDER BY run_ts, row_id)
)
SELECT ingest_date, id, kept_row_id, count(*) AS copies, count(DISTINCT run_ts) AS runs,
       count(*) FILTER (differs) AS conflicting_copies
FROM compared GROUP BY ALL

WITH cells AS (
  SELECT id, snapshot_date, column_name, cell, list_position(regexp_extract_all('@attributes', '\w+'), column_name) AS place
  FROM @silver_cells JOIN @daily USING (row_id, snapshot_date) WHERE column_name <> 'id'
), later AS (
  FROM cells WHERE snapshot_date > (SELECT min(snapshot_date) FROM silver_movies)
), earlier AS (
  SELECT cells.* REPLACE (calendar.snapshot_date AS snapshot_date)
  FROM cells JOIN @silver_days calendar ON previous_date = cells.snapshot_date
)
SELECT snapshot_date, id,
       CASE WHEN earlier.place IS NULL THEN 'added' WHEN later.place IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       string_agg(column_name, ',' ORDER BY later.place) FILTER (earlier.place = later.place) AS changed_fields
FROM later FULL JOIN earlier USING (snapshot_date, id, column_name)
WHERE change_kind <> 'changed' OR later.cell IS DISTINCT FROM earlier.cell GROUP BY ALL

WITH shares AS (
  SELECT snapshot_date AS seen_on, column_name, cell,
         count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS part
  FROM @silver_cells WHERE column_name IN ('status', 'original_language', 'adult', 'runtime', 'genres', 'production_countries')
  GROUP BY snapshot_date, column_name, cell
), paired AS (
  SELECT snapshot_date, column_name, previous_date, cell,
         sum(IF(seen_on = snapshot_date, part, 0)) AS later, sum(IF(seen_on = previous_date, part, 0)) AS earlier
  FROM @silver_days JOIN shares ON seen_on IN (snapshot_date, previous_date) WHERE previous_date IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, column_name, previous_date, sum(abs(later - earlier)) / 2 AS distance,
       sum(IF(cell IS NULL, later, 0)) AS null_share, sum(IF(cell IS NULL, earlier, 0)) AS previous_null_share,
       count(cell) FILTER (earlier = 0) AS new_values, count(cell) FILTER (later = 0) AS lost_values
FROM paired GROUP BY ALL

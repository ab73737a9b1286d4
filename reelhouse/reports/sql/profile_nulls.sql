WITH counts AS (
  SELECT snapshot_date, column_name, count(*) AS n, n - count(cell) AS null_count,
         10000 * null_count // n AS hundredths, 2 * (10000 * null_count % n) AS rest
  FROM @silver_cells GROUP BY snapshot_date, column_name
)
SELECT snapshot_date, column_name, null_count,
       (hundredths + IF(rest > n OR (rest = n AND hundredths % 2 = 1), 1, 0)) / 100 AS null_pct,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY null_pct DESC, column_name)::INTEGER AS place
FROM counts

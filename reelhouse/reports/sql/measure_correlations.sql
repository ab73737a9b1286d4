WITH paired AS (
  SELECT snapshot_date, a.column_name AS column_a, b.column_name AS column_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
  FROM @silver_numbers a JOIN @silver_numbers b USING (snapshot_date, row_id)
  WHERE column_a < column_b AND 'id' NOT IN (column_a, column_b)
), ranked AS (
  SELECT *, IF(x IS NULL, NULL, rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) AS x_rank,
         rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS y_rank
  FROM paired WINDOW pair AS (PARTITION BY snapshot_date, column_a, column_b)
)
SELECT snapshot_date, column_a, column_b, count(x) AS row_count,
       IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS linear_corr,
       IF(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS rank_corr
FROM ranked GROUP BY ALL

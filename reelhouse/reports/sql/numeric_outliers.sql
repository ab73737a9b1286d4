WITH cells AS (
  FROM (SELECT row_id, snapshot_date, COLUMNS('^(revenue|budget|runtime|vote_count)$')::DECIMAL(21,2) FROM silver_movies)
  UNPIVOT (x FOR column_name IN (revenue, budget, runtime, vote_count)) WHERE x <> 0
), quartiles AS (
  SELECT snapshot_date, column_name, list(x ORDER BY x) AS xs, count(*) - 1 AS last,
         (xs[last // 4 + 1] * (4 - last % 4) + xs[(last + 3) // 4 + 1] * (last % 4)) * 0.25 AS q1,
         (xs[3 * last // 4 + 1] * (4 - 3 * last % 4) + xs[(3 * last + 3) // 4 + 1] * (3 * last % 4)) * 0.25 AS q3,
         q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
  FROM cells GROUP BY snapshot_date, column_name
)
SELECT row_id, column_name, snapshot_date, x::DOUBLE AS measure, low::DOUBLE AS low_fence, high::DOUBLE AS high_fence
FROM cells JOIN quartiles USING (snapshot_date, column_name) WHERE x NOT BETWEEN low AND high

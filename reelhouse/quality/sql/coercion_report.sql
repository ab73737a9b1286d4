WITH judged AS (
  SELECT *, @text(cell) IS NOT NULL AS present,
         present AND CASE WHEN column_name IN ('id', 'vote_count', 'runtime') THEN @whole(cell) IS NULL
                          WHEN column_name IN ('vote_average', 'popularity') THEN @number(cell) IS NULL
                          WHEN column_name IN ('revenue', 'budget') THEN @amount(cell) IS NULL
                          WHEN column_name = 'release_date' THEN @date(cell) IS NULL
                          WHEN column_name = 'adult' THEN @flag(cell) IS NULL
                          ELSE false END AS unreadable,
         count(*) OVER (PARTITION BY run_ts, column_name, cell) AS copies
  FROM @raw_cells
)
SELECT run_ts, column_name, count(*) - count(cell) AS null_values, count(*) FILTER (cell = '') AS empty_values,
       count(*) FILTER (cell <> '' AND NOT present) AS placeholder_values,
       count(*) FILTER (unreadable) AS unreadable_values, count(*) FILTER (present AND NOT unreadable) AS kept_values,
       first(cell ORDER BY copies DESC, cell) FILTER (unreadable) AS top_unreadable
FROM judged GROUP BY ALL

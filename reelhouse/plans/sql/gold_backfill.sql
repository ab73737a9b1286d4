WITH @merge(silver_movies), table_rows AS (FROM @table_rows(silver_movies))
SELECT snapshot_date, table_name,
       sum(IF(added_on = snapshot_date, n, 0))::BIGINT AS rows_added,
       sum(IF(added_on > snapshot_date, 0, n))::BIGINT AS row_count
FROM (SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM silver_movies)) AS snapshot_date FROM table_rows)
GROUP BY ALL

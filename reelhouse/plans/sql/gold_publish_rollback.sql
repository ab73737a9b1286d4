WITH batch AS (FROM silver_movies WHERE snapshot_date = @last_day), @merge(batch)
SELECT moment, table_name, sum(IF(added_on IS NULL OR moment = 'after_retry', n, 0))::BIGINT AS row_count
FROM (SELECT *, unnest(['before', 'after_failure', 'after_retry']) AS moment FROM @table_rows(batch))
GROUP BY ALL

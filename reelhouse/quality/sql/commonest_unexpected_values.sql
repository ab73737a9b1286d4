SELECT rule_id, column_name, raw_value, count(*) AS row_count, min(run_ts) AS first_run, max(run_ts) AS last_run,
       row_number() OVER (PARTITION BY rule_id ORDER BY row_count DESC, raw_value NULLS FIRST)::INTEGER AS place
FROM (@unexpected_values) GROUP BY rule_id, column_name, raw_value QUALIFY place <= 20

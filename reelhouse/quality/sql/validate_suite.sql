SELECT * EXCLUDE (row_count) FROM @rule_results(run_ts)

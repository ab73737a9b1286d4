WITH results AS (
  SELECT * RENAME (success AS passed), lag(success) OVER (PARTITION BY rule_id ORDER BY run_ts) AS passed_before
  FROM @rule_results(run_ts)
)
SELECT run_ts, max(row_count) AS row_count, count(*) FILTER (passed)::INTEGER AS rules_passed,
       count(*) FILTER (NOT passed)::INTEGER AS rules_failed, bool_and(passed) AS success,
       coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (NOT passed), '') AS failed_rules,
       coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (passed_before AND NOT passed),
                IF(count(passed_before) > 0, '', NULL)) AS newly_failed,
       run_ts = max(run_ts) OVER () AS is_latest
FROM results GROUP BY run_ts

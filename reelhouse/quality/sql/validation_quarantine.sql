WITH cells AS (FROM @raw_cells)
SELECT row_id, run_ts, NOT bool_or(offends) AS accepted,
       coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (offends), '') AS failed_rules
FROM @judged(cells, row_id) GROUP BY ALL

-- The raw suite's results per delivered file, for the rules that run on it.
(SELECT file_id, rule_id, column_name, count(*) FILTER (is_evaluated) AS evaluated,
        count(*) FILTER (offends) AS unexpected, 100 * unexpected / nullif(evaluated, 0) AS unexpected_pct,
        place IS NOT NULL AND 100 * (evaluated - unexpected) >= required * evaluated AS success
 FROM (SELECT file_id, unnest(range(1, 20))::INTEGER AS rule_id FROM headers) JOIN @rules USING (rule_id)
 LEFT JOIN header_columns USING (file_id, column_name)
 LEFT JOIN @judged(csv_cells, file_id) USING (file_id, rule_id, column_name, required)
 WHERE rule_id <= 5 OR place IS NOT NULL GROUP BY file_id, rule_id, column_name, required, place)

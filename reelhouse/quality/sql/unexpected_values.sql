WITH cells AS (FROM @raw_cells)
SELECT row_id, rule_id, run_ts, column_name, cell AS raw_value FROM @judged(cells, run_ts) WHERE offends

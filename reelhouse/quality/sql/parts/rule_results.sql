-- The raw suite's results over raw_movies, grouped by $1.
(WITH cells AS (SELECT *, run_ts::DATE AS ingest_date FROM @raw_cells)
 SELECT $1, rule_id, column_name, count(*) AS row_count, count(*) FILTER (is_evaluated) AS evaluated,
        count(*) FILTER (offends) AS unexpected, 100 * (evaluated - unexpected) >= required * evaluated AS success
 FROM @judged(cells, $1) GROUP BY $1, rule_id, column_name, required)

SELECT row_id, run_ts, run_ts::DATE AS ingest_date, nullif(COLUMNS(* EXCLUDE (row_id, run_ts)), '') FROM raw_movies

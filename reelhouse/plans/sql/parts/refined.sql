-- The typed first row per day and id of the raw relation $1. Within a run, $2 and then row_id give the order.
(FROM @typed($1) QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY run_ts, $2, row_id) = 1)

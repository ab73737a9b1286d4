-- One silver row per movie and day.
(FROM @silver WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY row_id) = 1)

-- Each movie's latest silver row.
(FROM @silver WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, row_id) = 1)

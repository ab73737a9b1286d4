-- One row per silver row and source field, with the value as text.
(FROM (SELECT row_id, snapshot_date,
              COLUMNS(* EXCLUDE (row_id, snapshot_date, keywords, spoken_languages, franchise))::VARCHAR
       FROM @silver)
 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, @attributes)))

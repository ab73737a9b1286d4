-- One row per silver row and numeric field.
(FROM (SELECT row_id, snapshot_date,
              COLUMNS('^(id|vote_average|vote_count|revenue|runtime|budget|popularity)$')::DOUBLE
       FROM @silver)
 UNPIVOT INCLUDE NULLS (x FOR column_name IN (id, vote_average, vote_count, revenue, runtime, budget, popularity)))

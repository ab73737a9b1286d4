-- One row per raw row and source field.
(FROM raw_movies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, @attributes)))

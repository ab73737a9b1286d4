WITH @csv,
counts AS (
  SELECT file_id, column_name, count(@text(cell)) AS value_count, count(@whole(cell)) AS whole_count,
         count(@number(cell)) AS number_count, count(@date(cell)) AS date_count, count(@flag(cell)) AS flag_count
  FROM header_columns LEFT JOIN csv_cells USING (file_id, column_name) GROUP BY ALL
)
SELECT file_id, column_name,
       CASE value_count WHEN 0 THEN 'empty' WHEN whole_count THEN 'whole' WHEN number_count THEN 'number'
                        WHEN date_count THEN 'date' WHEN flag_count THEN 'flag' ELSE 'text' END AS inferred_type,
       value_count, number_count, date_count
FROM counts

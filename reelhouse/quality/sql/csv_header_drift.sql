WITH @csv,
expected AS (
  SELECT file_id, unnest(regexp_extract_all('id, @attributes', '\w+')) AS column_name,
         unnest(range(1, 23))::INTEGER AS expected_place
  FROM headers
)
SELECT file_id, column_name, expected_place, place AS actual_place,
       CASE WHEN place IS NULL THEN 'absent' WHEN expected_place IS NULL THEN 'extra'
            WHEN place <> expected_place THEN 'moved' ELSE 'same' END AS drift,
       count(@text(cell)) AS value_count
FROM expected FULL JOIN header_columns USING (file_id, column_name) LEFT JOIN csv_cells USING (file_id, column_name)
GROUP BY ALL

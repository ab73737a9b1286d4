-- Defines headers, header_columns, records, csv_cells and csv_rows from csv_records.
split_records AS (
  SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
         IF(is_header, regexp_replace(record_text, '^\x{feff}', ''), record_text) || ',' AS ended,
         CASE WHEN regexp_full_match(ended, '(("([^"]|"")*"|[^",\r\n][^,\r\n]*|),)*')
              THEN [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                    FOR field IN regexp_extract_all(ended, '("(?:[^"]|"")*"|[^,]*),', 1)] END AS fields
  FROM csv_records
), headers AS (
  SELECT file_id, delivered_at AS file_time, fields AS header FROM split_records WHERE is_header
), header_columns AS (
  SELECT DISTINCT file_id, column_name, list_position(header, column_name) AS place
  FROM (SELECT *, unnest(header) AS column_name FROM headers)
), records AS (
  SELECT *, coalesce(len(fields) = len(header), false) AS well_formed
  FROM split_records JOIN headers USING (file_id) WHERE NOT is_header
), csv_cells AS (
  SELECT file_id, line_no AS row_id, column_name, fields[place] AS cell
  FROM records JOIN header_columns USING (file_id) WHERE well_formed
), csv_rows AS (
  FROM (SELECT file_id, file_time AS run_ts, line_no AS row_id, unnest(header) AS column_name,
               unnest([fields[list_position(header, name)] FOR name IN header]) AS cell
        FROM records WHERE well_formed)
  PIVOT (max(@text(cell)) FOR column_name IN (id, @attributes) GROUP BY file_id, run_ts, row_id)
)

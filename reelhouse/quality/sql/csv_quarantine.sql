WITH @csv
SELECT file_id, line_no,
       CASE WHEN len(fields) < len(header) THEN 'too_few_fields' WHEN len(fields) > len(header) THEN 'too_many_fields'
            ELSE 'bad_quoting' END AS reason,
       IF(reason = 'bad_quoting', NULL, len(header))::INTEGER AS expected_fields,
       IF(reason = 'bad_quoting', NULL, len(fields))::INTEGER AS found_fields, record_text
FROM records WHERE NOT well_formed

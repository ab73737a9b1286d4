FROM (SELECT row_id, field,
             unnest([IF(left(stripped, 1) IN ('[', '{') AND NOT from_json, 'broken_structure', NULL),
                     IF(list_unique(names) < len(names), 'repeated_name', NULL),
                     IF(len(names) = 0, 'no_names', NULL)]) AS defect,
             list_text, len(names)::INTEGER AS name_count
      FROM @list_values(silver_movies))
WHERE defect IS NOT NULL

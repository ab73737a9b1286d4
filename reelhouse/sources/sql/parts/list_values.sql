-- One row per row of the relation $1 and non-null list field, with its names and whether they came from JSON.
(WITH texts AS (
   SELECT *, @strip(list_text) AS stripped, replace(stripped, '''', '"') AS quoted
   FROM $1 UNPIVOT (list_text FOR field IN (genres, production_companies, production_countries))
 ), documents AS (
   SELECT *, CASE WHEN json_valid(quoted)
                   AND NOT regexp_matches(regexp_replace(quoted, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
                  THEN quoted END::JSON AS document
   FROM texts
 ), entries AS (
   SELECT *, string_split(stripped, ',') AS parts,
          [entry ->> '$'
           FOR entry IN CASE json_type(document)
                          WHEN 'ARRAY' THEN [coalesce(json_extract(item, '$.name'), item)
                                             FOR item IN json_extract(document, '$[*]')]
                          ELSE [json_extract(document, '$.name')] END
           IF json_type(entry) = 'VARCHAR'] AS strings
   FROM documents
 )
 SELECT *, coalesce(len(IF(json_type(document) = 'ARRAY', @stripped_names(strings), strings)) > 0, false) AS from_json,
        IF(from_json, @stripped_names(strings), @stripped_names(parts)) AS names
 FROM entries)

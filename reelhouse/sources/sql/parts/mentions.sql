-- Every name that a row with an id in the relation $1 gives, by source field.
(SELECT id AS movie_id, snapshot_date, field, unnest(names) AS member_name FROM @list_values($1) WHERE id IS NOT NULL
 UNION ALL
 SELECT id, snapshot_date, field, member_name
 FROM $1 UNPIVOT (member_name FOR field IN (original_language, status)) WHERE id IS NOT NULL)

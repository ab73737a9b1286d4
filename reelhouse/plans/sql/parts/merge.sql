-- Defines new_members, all_members and new_links for a load of the silver relation $1.
mentioned AS (FROM @mentions($1)),
highest_keys AS (
  SELECT field, max(member_id) AS highest
  FROM (FROM @members UNION ALL BY NAME FROM @links UNION ALL BY NAME
        SELECT 'status' AS field, dim_status_id AS member_id FROM fact_movies)
  GROUP BY field
), new_members AS (
  SELECT field, member_name, min(snapshot_date) AS added_on,
         row_number() OVER (PARTITION BY field ORDER BY added_on, member_name) AS key_order,
         greatest(max(highest), 0) + key_order AS member_id
  FROM mentioned ANTI JOIN @members USING (field, member_name) LEFT JOIN highest_keys USING (field)
  GROUP BY field, member_name
), all_members AS (
  FROM @members UNION ALL SELECT field, member_id, member_name FROM new_members
), new_links AS (
  SELECT field, movie_id, member_id, min(snapshot_date) AS added_on
  FROM mentioned JOIN all_members USING (field, member_name) ANTI JOIN @links USING (field, movie_id, member_id)
  GROUP BY ALL
)

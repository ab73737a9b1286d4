-- The links of the source field $1 after loading all silver days, by member name under the heading $2.
WITH @merge(silver_movies)
SELECT movie_id, member_name AS $2, count(*) AS link_rows, min(added_on) AS added_on
FROM (FROM @links UNION ALL BY NAME FROM new_links) JOIN all_members USING (field, member_id)
WHERE field = '$1' GROUP BY ALL

-- The fact with one row per distinct existing member that it is linked to for the source field $1.
(FROM (SELECT DISTINCT * FROM @links JOIN @members USING (field, member_id) WHERE field = '$1')
 JOIN @fact USING (movie_id))

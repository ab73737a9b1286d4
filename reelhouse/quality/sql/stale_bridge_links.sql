WITH latest AS (FROM @latest)
SELECT DISTINCT bridge AS table_name, movie_id, member_id, member_name, snapshot_date AS checked_on
FROM @links JOIN @members USING (field, member_id) JOIN @table_names USING (field) JOIN latest ON id = movie_id
ANTI JOIN @mentions(latest) USING (movie_id, field, member_name)

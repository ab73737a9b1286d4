WITH @merge(silver_movies)
SELECT dimension AS table_name, member_name, member_id, key_order, added_on
FROM new_members JOIN @table_names USING (field) WHERE field IN ('genres', 'production_countries', 'status')

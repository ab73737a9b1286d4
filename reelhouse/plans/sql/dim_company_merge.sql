WITH @merge(silver_movies)
SELECT member_name AS company_name, member_id AS company_id, key_order, added_on
FROM new_members WHERE field = 'production_companies'

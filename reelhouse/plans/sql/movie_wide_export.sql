WITH named AS (SELECT DISTINCT movie_id, field, member_name FROM @links JOIN @members USING (field, member_id))
SELECT movie_id, title, release_date, revenue, profit, language_code, status,
       string_agg(member_name, '|' ORDER BY member_name) FILTER (field = 'genres') AS genres,
       string_agg(member_name, '|' ORDER BY member_name) FILTER (field = 'production_companies') AS companies,
       string_agg(member_name, '|' ORDER BY member_name) FILTER (field = 'production_countries') AS countries
FROM @star LEFT JOIN named USING (movie_id) GROUP BY ALL

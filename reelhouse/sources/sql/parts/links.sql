-- The stored rows of all bridges.
(SELECT 'genres' AS field, movie_id, genre_id AS member_id FROM bridge_movie_genre
 UNION ALL SELECT 'production_companies', movie_id, production_company_id FROM bridge_movie_production_company
 UNION ALL SELECT 'production_countries', movie_id, production_country_id FROM bridge_movie_production_country)

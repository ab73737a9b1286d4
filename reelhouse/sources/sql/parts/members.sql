-- The stored members of all dimensions.
(SELECT 'genres' AS field, genre_id AS member_id, genre_name AS member_name FROM dim_genre
 UNION ALL SELECT 'production_companies', company_id, company_name FROM dim_production_company
 UNION ALL SELECT 'production_countries', country_id, country_name FROM dim_production_country
 UNION ALL SELECT 'original_language', id, language_code FROM dim_language
 UNION ALL SELECT 'status', id, status FROM dim_status)

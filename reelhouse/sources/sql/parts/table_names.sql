-- The dimension and bridge of each source field.
(FROM (VALUES ('genres', 'dim_genre', 'bridge_movie_genre'),
              ('production_companies', 'dim_production_company', 'bridge_movie_production_company'),
              ('production_countries', 'dim_production_country', 'bridge_movie_production_country'),
              ('original_language', 'dim_language', 'bridge_movie_language'),
              ('status', 'dim_status', NULL)) named(field, dimension, bridge))

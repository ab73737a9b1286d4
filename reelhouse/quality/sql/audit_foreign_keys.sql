WITH checks(table_name, column_name, field) AS (
  VALUES ('fact_movies', 'dim_language_id', 'original_language'), ('fact_movies', 'dim_status_id', 'status'),
         ('bridge_movie_genre', 'genre_id', 'genres'),
         ('bridge_movie_production_company', 'production_company_id', 'production_companies'),
         ('bridge_movie_production_country', 'production_country_id', 'production_countries'),
         ('bridge_movie_genre', 'movie_id', 'genres'),
         ('bridge_movie_production_company', 'movie_id', 'production_companies'),
         ('bridge_movie_production_country', 'movie_id', 'production_countries')
), uses AS (
  FROM @links
  UNION ALL SELECT unnest(['original_language', 'status']), movie_id, unnest([dim_language_id, dim_status_id]) FROM fact_movies
), checked AS (
  SELECT table_name, column_name, movie_id, IF(column_name = 'movie_id', movie_id, member_id) AS key_value,
         IF(column_name = 'movie_id', movie_id NOT IN (SELECT movie_id FROM fact_movies), member_name IS NULL) AS orphan
  FROM checks LEFT JOIN uses USING (field) LEFT JOIN @members USING (field, member_id)
)
SELECT table_name, column_name, count(movie_id) - count(key_value) AS null_rows, count(key_value) AS checked_rows,
       count(key_value) FILTER (orphan) AS orphan_rows, count(DISTINCT key_value) FILTER (orphan) AS orphan_keys,
       orphan_rows = 0 AS success
FROM checked GROUP BY table_name, column_name

SELECT s.id AS movie_id, language_code, l.id AS language_id, min(snapshot_date) AS added_on
FROM silver_movies s JOIN @merged_languages l ON language_code = original_language
WHERE s.id IS NOT NULL GROUP BY ALL

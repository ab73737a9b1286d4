SELECT id AS movie_id, title, release_date, revenue, budget, revenue - budget AS profit, vote_average, vote_count,
       popularity, original_language AS language_code, status, snapshot_date::TIMESTAMP AS updated_at
FROM @latest
UNION ALL BY NAME
SELECT * EXCLUDE (dim_language_id, dim_status_id) FROM @star ANTI JOIN silver_movies ON id = movie_id

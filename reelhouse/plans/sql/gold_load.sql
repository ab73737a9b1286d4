WITH batch AS (FROM silver_movies WHERE snapshot_date = @last_day), @merge(batch),
movies AS (
  SELECT id AS movie_id, title, revenue - budget AS profit, snapshot_date::TIMESTAMP AS updated_at,
         original_language AS language_code, status, coalesce(title, 'Unknown Title') AS dim_title
  FROM @daily WHERE snapshot_date = @last_day
  UNION ALL
  SELECT movie_id, title, profit, updated_at, language_code, status, NULL FROM @star ANTI JOIN batch ON id = movie_id
)
SELECT movies.*,
       count(DISTINCT member_id) FILTER (field = 'genres') AS genres,
       count(DISTINCT member_id) FILTER (field = 'production_companies') AS companies,
       count(DISTINCT member_id) FILTER (field = 'production_countries') AS countries,
       count(DISTINCT member_id) FILTER (field = 'original_language') AS languages
FROM movies LEFT JOIN (FROM @links UNION ALL BY NAME FROM new_links) USING (movie_id) GROUP BY ALL

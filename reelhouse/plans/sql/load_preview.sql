WITH compared AS (
  SELECT s.id, f.movie_id IS NULL AS is_new,
         concat_ws(',', IF(s.title IS DISTINCT FROM f.title, 'title', NULL),
                   IF(s.release_date IS DISTINCT FROM f.release_date, 'release_date', NULL),
                   IF(s.revenue IS DISTINCT FROM f.revenue, 'revenue', NULL),
                   IF(s.budget IS DISTINCT FROM f.budget, 'budget', NULL),
                   IF(s.vote_average IS DISTINCT FROM f.vote_average, 'vote_average', NULL),
                   IF(s.vote_count IS DISTINCT FROM f.vote_count, 'vote_count', NULL),
                   IF(s.popularity IS DISTINCT FROM f.popularity, 'popularity', NULL),
                   IF(s.original_language IS DISTINCT FROM f.language_code, 'original_language', NULL),
                   IF(s.status IS DISTINCT FROM f.status, 'status', NULL)) AS changed,
         [s.title IS NULL AND f.title IS NOT NULL, s.release_date IS NULL AND f.release_date IS NOT NULL,
          s.revenue IS NULL AND f.revenue IS NOT NULL, s.budget IS NULL AND f.budget IS NOT NULL,
          s.vote_average IS NULL AND f.vote_average IS NOT NULL, s.vote_count IS NULL AND f.vote_count IS NOT NULL,
          s.popularity IS NULL AND f.popularity IS NOT NULL, s.status IS NULL AND f.status IS NOT NULL,
          s.original_language IS NULL AND f.language_code IS NOT NULL] AS erased
  FROM @daily s LEFT JOIN @star f ON f.movie_id = s.id WHERE snapshot_date = @last_day
)
SELECT id AS movie_id, CASE WHEN is_new THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS load_action,
       IF(load_action = 'update', changed, NULL) AS changed_fields, list_sum(erased::INTEGER[])::INTEGER AS erased_values
FROM compared

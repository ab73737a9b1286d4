SELECT id AS movie_id, snapshot_date AS loaded_on, title, release_date, revenue, budget, vote_average, vote_count,
       popularity, original_language, status, revenue - budget AS profit
FROM @daily WHERE snapshot_date = @last_day

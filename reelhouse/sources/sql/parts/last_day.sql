-- The latest silver day.
(SELECT max(snapshot_date) FROM silver_movies)

-- Each silver day with the nearest earlier one.
(SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
 FROM silver_movies GROUP BY snapshot_date)

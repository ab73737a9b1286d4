FROM (SELECT run_ts::DATE AS snapshot_date, count(DISTINCT run_ts) AS runs, count(*) AS raw_rows FROM raw_movies GROUP BY ALL)
JOIN (SELECT snapshot_date, count(*) AS silver_rows, count(*) - count(title) AS null_titles,
             count(*) - count(release_date) AS null_dates, sum(revenue) AS revenue
      FROM @refined(raw_movies, row_id) GROUP BY ALL) USING (snapshot_date)

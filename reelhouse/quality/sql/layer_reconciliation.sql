WITH typed AS (SELECT run_ts, row_id, @whole(id) AS id, @amount(revenue) AS revenue FROM raw_movies),
fates AS (
  SELECT *, CASE WHEN id IS NULL THEN 'no_id'
                 WHEN row_number() OVER (PARTITION BY run_ts::DATE, id ORDER BY run_ts, row_id) > 1 THEN 'repeat'
                 WHEN id IN (SELECT movie_id FROM fact_movies) THEN 'known_movie' ELSE 'new_movie' END AS fate
  FROM typed
)
SELECT run_ts, fate, count(*) AS row_count, sum(revenue) AS revenue FROM fates GROUP BY ALL

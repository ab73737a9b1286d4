SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, original_language)::INTEGER AS place,
       original_language AS language_code, count(*) AS movies
FROM silver_movies WHERE original_language IS NOT NULL GROUP BY snapshot_date, original_language QUALIFY place <= 10

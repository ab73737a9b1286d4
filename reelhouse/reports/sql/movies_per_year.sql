SELECT year(release_date)::INTEGER AS release_year, count(*) AS movies
FROM fact_movies WHERE release_date IS NOT NULL GROUP BY ALL

SELECT row_number() OVER (ORDER BY count(*) DESC, status)::INTEGER AS place, status, count(*) AS movies
FROM fact_movies JOIN dim_status ON id = dim_status_id GROUP BY status

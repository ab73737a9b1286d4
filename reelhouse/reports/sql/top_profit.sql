SELECT row_number() OVER (ORDER BY profit DESC, movie_id)::INTEGER AS place, movie_id, title, profit
FROM fact_movies WHERE profit IS NOT NULL QUALIFY place <= 10

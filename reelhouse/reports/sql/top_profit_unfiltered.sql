SELECT row_number() OVER (ORDER BY profit DESC NULLS FIRST, movie_id)::INTEGER AS place, movie_id, title, profit
FROM fact_movies QUALIFY place <= 10

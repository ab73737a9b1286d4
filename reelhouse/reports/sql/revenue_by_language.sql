SELECT row_number() OVER (ORDER BY sum(revenue) DESC, language_code)::INTEGER AS place, language_code,
       sum(revenue) AS revenue
FROM fact_movies JOIN dim_language ON id = dim_language_id WHERE revenue > 0
GROUP BY language_code QUALIFY place <= 15

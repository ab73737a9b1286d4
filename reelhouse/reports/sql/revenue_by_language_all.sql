SELECT row_number() OVER (ORDER BY sum(revenue) DESC NULLS FIRST, language_code)::INTEGER AS place, language_code,
       sum(revenue) AS revenue
FROM fact_movies JOIN dim_language ON id = dim_language_id GROUP BY language_code

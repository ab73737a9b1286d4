SELECT row_number() OVER (ORDER BY avg_rating DESC, language_code)::INTEGER AS place, *
FROM (SELECT language_code, count(*) AS rated_movies, @rounded_rating AS avg_rating
      FROM @fact JOIN dim_language ON id = dim_language_id WHERE vote_average > 0
      GROUP BY language_code HAVING rated_movies >= 50)

SELECT row_number() OVER (ORDER BY f.popularity DESC, movie_id)::INTEGER AS place, movie_id, title,
       round(f.popularity::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS popularity,
       round(vote_average::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS rating, vote_count AS votes,
       year(release_date)::INTEGER AS release_year, (revenue * 0.000001)::DECIMAL(20, 1) AS revenue_millions
FROM @fact f WHERE f.popularity IS NOT NULL QUALIFY place <= 10

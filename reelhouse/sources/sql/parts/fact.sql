-- The fact with NaN and the infinities as null.
(SELECT * REPLACE (@finite(vote_average) AS vote_average, @finite(popularity) AS popularity) FROM fact_movies)

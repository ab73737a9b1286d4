SELECT id AS movie_id, coalesce(title, 'Unknown Title') AS title, release_date,
       coalesce(s.revenue, 0) AS revenue, coalesce(s.budget, 0) AS budget, coalesce(s.revenue - s.budget, 0) AS profit,
       coalesce(vote_average, 0) AS vote_average, coalesce(vote_count, 0) AS vote_count,
       coalesce(popularity, 0) AS popularity
FROM @latest s

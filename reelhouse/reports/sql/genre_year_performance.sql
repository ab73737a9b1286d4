SELECT member_id AS genre_id, year(release_date)::INTEGER AS release_year, member_name AS genre_name, count(*) AS movies,
       sum(revenue) FILTER (revenue > 0) AS revenue,
       sum(revenue) FILTER (revenue > 0 AND budget > 0)::DOUBLE / sum(budget) FILTER (revenue > 0 AND budget > 0) AS return_ratio,
       avg(vote_average) FILTER (vote_average > 0) AS avg_rating
FROM @linked(genres) GROUP BY ALL

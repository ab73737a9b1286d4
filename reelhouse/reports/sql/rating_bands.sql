SELECT movie_id, round(vote_average::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS rating,
       CASE WHEN rating < 6 THEN 'red' WHEN rating < 7.5 THEN 'yellow' WHEN rating >= 7.5 THEN 'green' END AS band
FROM @fact

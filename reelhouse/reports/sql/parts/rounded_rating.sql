-- The exact mean of the ratings above zero, to two places with halves up.
(2 * sum((vote_average::VARCHAR::DECIMAL(25, 12) * 1000000000000)::HUGEINT) FILTER (vote_average > 0)
   // count(*) FILTER (vote_average > 0) + 10000000000) // 20000000000 / 100

SELECT load_day, check_name, count(sound) AS evaluated, count(*) FILTER (NOT sound) AS unexpected, unexpected = 0 AS success
FROM (SELECT updated_at::DATE AS load_day, f.title IS NOT NULL AS title,
             year(f.release_date) BETWEEN 1888 AND 2030 AS release_date, f.vote_average BETWEEN 0 AND 10 AS vote_average,
             f.vote_count >= 0 AS vote_count, f.revenue >= 0 AS revenue, f.budget >= 0 AS budget,
             f.profit IS NOT DISTINCT FROM f.revenue - f.budget AS profit
      FROM @fact f)
UNPIVOT INCLUDE NULLS (sound FOR check_name IN (title, release_date, vote_average, vote_count, revenue, budget, profit))
GROUP BY load_day, check_name

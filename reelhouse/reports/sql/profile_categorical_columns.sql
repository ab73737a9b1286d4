SELECT snapshot_date, column_name, count(DISTINCT cell) AS distinct_values, distinct_values / count(*) AS distinct_ratio,
       avg(length(cell)) AS mean_length,
       distinct_values > 0 AND 20 * distinct_values <= count(*) AND mean_length <= 50
         AND column_name IN ('status', 'original_language', 'genres', 'production_companies', 'production_countries')
         AS categorical
FROM @silver_cells
WHERE column_name NOT IN ('id', 'vote_average', 'vote_count', 'release_date', 'revenue', 'runtime', 'adult', 'budget', 'popularity')
GROUP BY snapshot_date, column_name

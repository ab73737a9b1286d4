WITH years AS (
  SELECT language_code, year(release_date)::INTEGER AS release_year, sum(revenue) AS revenue
  FROM fact_movies JOIN dim_language ON id = dim_language_id WHERE revenue > 0 AND release_date IS NOT NULL GROUP BY ALL
)
SELECT y.*, y.revenue::DOUBLE / earlier.revenue - 1 AS growth,
       sum(y.revenue) OVER (PARTITION BY y.language_code ORDER BY y.release_year) AS running_revenue,
       y.revenue::DOUBLE / sum(y.revenue) OVER (PARTITION BY y.release_year) AS year_share
FROM years y LEFT JOIN years earlier ON earlier.language_code = y.language_code AND earlier.release_year = y.release_year - 1

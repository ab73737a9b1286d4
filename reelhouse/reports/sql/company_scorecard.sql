SELECT member_id AS company_id, member_name AS company_name, count(*) AS movies, sum(greatest(revenue, 0)) AS revenue,
       sum(greatest(revenue, 0)::DOUBLE / producers) AS shared_revenue,
       min(release_date) AS first_release, max(release_date) AS last_release,
       first(movie_id ORDER BY profit DESC, movie_id) FILTER (profit IS NOT NULL) AS best_movie_id
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS producers FROM @linked(production_companies)) GROUP BY ALL

WITH made AS (
  SELECT *, count(*) OVER (PARTITION BY member_name) AS own_movies
  FROM (SELECT DISTINCT movie_id, member_name, revenue FROM @linked(production_countries))
)
SELECT a.member_name AS country_a, b.member_name AS country_b, count(*) AS movies,
       sum(a.revenue) FILTER (a.revenue > 0) AS revenue, count(*) / (max(a.own_movies + b.own_movies) - count(*)) AS overlap
FROM made a JOIN made b ON a.movie_id = b.movie_id AND a.member_name < b.member_name GROUP BY ALL

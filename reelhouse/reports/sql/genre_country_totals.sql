WITH counted_once AS (
  SELECT ['cell', 'genre', 'country', 'total'][grouping(g.member_name, c.member_name) + 1] AS group_level,
         g.member_name AS genre_name, c.member_name AS country_name, max(g.revenue) AS revenue
  FROM @linked(genres) g JOIN @linked(production_countries) c USING (movie_id)
  GROUP BY movie_id, CUBE (g.member_name, c.member_name)
)
SELECT group_level, genre_name, country_name, count(*) AS movies, sum(revenue) FILTER (revenue > 0) AS revenue
FROM counted_once GROUP BY ALL

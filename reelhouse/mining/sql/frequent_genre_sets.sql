WITH RECURSIVE linked AS (SELECT movie_id, member_id FROM @linked(genres)),
shares AS (
  SELECT *, count(DISTINCT movie_id) OVER () AS n, count(*) OVER (PARTITION BY member_id) / n AS part FROM linked
), subsets AS (
  SELECT movie_id, n, [member_id] AS ids, part AS by_chance FROM shares
  UNION ALL
  SELECT movie_id, n, list_append(ids, member_id), by_chance * part
  FROM subsets JOIN shares USING (movie_id, n) WHERE member_id > ids[-1]
)
SELECT array_to_string(ids, ',') AS genre_ids, len(ids)::INTEGER AS set_size, count(*) AS movies,
       movies / n / max(by_chance) AS lift
FROM subsets GROUP BY ids, n HAVING movies >= 2 AND 500 * movies >= n

WITH matches AS (
  SELECT *, unnest(['all', IF(year(release_date) BETWEEN 2010 AND 2014, 'dates', NULL),
                    IF(language_code = 'fr', 'language', NULL),
                    IF(year(release_date) BETWEEN 2010 AND 2014 AND language_code = 'fr', 'both', NULL)]) AS lookup
  FROM @star
)
SELECT lookup, count(movie_id) AS movies, sum(revenue) AS revenue,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM (SELECT unnest(['all', 'dates', 'language', 'both']) AS lookup) LEFT JOIN matches USING (lookup) GROUP BY lookup

SELECT grouping(language_code, status, release_year)::INTEGER AS rolled_up, language_code, status, release_year,
       count(*) AS movies, sum(revenue) FILTER (revenue > 0) AS revenue, sum(profit) AS profit,
       avg(vote_average) FILTER (vote_average > 0) AS avg_rating
FROM (SELECT *, year(release_date)::INTEGER AS release_year FROM @star)
GROUP BY CUBE (language_code, status, release_year) HAVING movies > 0

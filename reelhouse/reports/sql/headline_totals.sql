SELECT count(*) AS movies, sum(revenue) FILTER (revenue > 0) AS revenue, @rounded_rating AS avg_rating,
       (SELECT count(*) FROM dim_language) AS languages
FROM @fact

SELECT member_id AS company_id, row_number() OVER (PARTITION BY member_id ORDER BY profit DESC, movie_id)::INTEGER AS place,
       member_name AS company_name, movie_id, title, profit
FROM @linked(production_companies) WHERE profit IS NOT NULL QUALIFY place <= 10

WITH grouped AS (
  SELECT company_id, min(company_id) OVER variants AS kept_id, arg_min(company_name, company_id) OVER variants AS kept_name,
         count(*) OVER variants AS group_size
  FROM (SELECT *, regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g') AS match_text FROM dim_production_company)
  WINDOW variants AS (PARTITION BY match_text, IF(match_text = '', company_id, 0))
), movies AS (
  SELECT kept_id, count(DISTINCT movie_id) AS group_movies
  FROM grouped LEFT JOIN bridge_movie_production_company ON production_company_id = company_id GROUP BY kept_id
)
FROM grouped JOIN movies USING (kept_id)

-- The language dimension after loading all silver days.
(SELECT language_code, id, NULL::DATE AS added_on FROM dim_language
 UNION ALL
 SELECT original_language,
        greatest((SELECT max(id) FROM dim_language), (SELECT max(dim_language_id) FROM fact_movies), 0)
          + row_number() OVER (ORDER BY min((snapshot_date, row_id))),
        min(snapshot_date)
 FROM silver_movies s ANTI JOIN dim_language ON language_code = original_language
 WHERE s.id IS NOT NULL AND original_language IS NOT NULL GROUP BY original_language)

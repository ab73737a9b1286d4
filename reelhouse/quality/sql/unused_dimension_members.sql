WITH used AS (
  SELECT field, member_id FROM @links JOIN fact_movies USING (movie_id)
  UNION SELECT unnest(['original_language', 'status']), unnest([dim_language_id, dim_status_id]) FROM fact_movies
)
SELECT dimension AS table_name, member_id, member_name
FROM @members JOIN @table_names USING (field) ANTI JOIN used USING (field, member_id)

-- After the merge of $1: one row per warehouse row with the day that added it, and a filler with n = 0 per table.
(SELECT dimension AS table_name, added_on, 1 AS n
 FROM (FROM @members UNION ALL BY NAME FROM new_members) JOIN @table_names USING (field)
 UNION ALL SELECT bridge, added_on, 1 FROM (FROM @links UNION ALL BY NAME FROM new_links) JOIN @table_names USING (field)
           WHERE bridge IS NOT NULL
 UNION ALL SELECT 'fact_movies', NULL, 1 FROM fact_movies
 UNION ALL SELECT 'fact_movies', min(snapshot_date), 1
           FROM $1 ANTI JOIN fact_movies ON id = movie_id WHERE id IS NOT NULL GROUP BY id
 UNION ALL SELECT 'dim_movies', min(snapshot_date), 1 FROM $1 WHERE id IS NOT NULL GROUP BY id
 UNION ALL SELECT unnest(['fact_movies', 'dim_movies', dimension, coalesce(bridge, dimension)]), NULL, 0 FROM @table_names)

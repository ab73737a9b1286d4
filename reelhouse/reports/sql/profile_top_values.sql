SELECT snapshot_date, column_name,
       row_number() OVER (PARTITION BY snapshot_date, column_name ORDER BY count(*) DESC, cell)::INTEGER AS place,
       cell AS item, count(*) AS row_count
FROM @silver_cells JOIN (@profile_categorical_columns) USING (snapshot_date, column_name)
WHERE categorical AND cell IS NOT NULL GROUP BY snapshot_date, column_name, cell QUALIFY place <= 5

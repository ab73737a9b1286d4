SELECT row_id, field, generate_subscripts(names, 1)::INTEGER AS place, unnest(names) AS name FROM @list_values(silver_movies)

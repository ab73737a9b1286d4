SELECT row_id, field, generate_subscripts(names, 1)::INTEGER AS place, unnest(names) AS name
FROM (SELECT *, @stripped_names(texts) AS names
      FROM (SELECT row_id, unnest(['keywords', 'spoken_languages', 'franchise']) AS field,
                   unnest([keywords, [spoken.name FOR spoken IN spoken_languages], [franchise.name]]) AS texts
            FROM silver_movies))

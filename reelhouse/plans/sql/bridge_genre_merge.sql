@merged_bridge(genres, genre_name)

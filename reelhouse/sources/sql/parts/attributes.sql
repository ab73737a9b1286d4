-- The source fields after the id, in order.
title, vote_average, vote_count, status, release_date, revenue, runtime, adult, budget, original_language,
popularity, genres, production_companies, production_countries, original_title, overview, tagline, homepage,
imdb_id, poster_path, backdrop_path

-- The raw relation $1 with its day, and with every source field read as its type.
(SELECT run_ts::DATE AS snapshot_date, adult AS adult_text,
        * REPLACE (@whole(id) AS id, @text(title) AS title, @number(vote_average) AS vote_average,
                   @whole(vote_count) AS vote_count, @text(status) AS status,
                   @date(release_date) AS release_date, @amount(revenue) AS revenue,
                   @whole(runtime) AS runtime, @flag(adult) AS adult, @amount(budget) AS budget,
                   @text(original_language) AS original_language, @number(popularity) AS popularity,
                   @text(genres) AS genres, @text(production_companies) AS production_companies,
                   @text(production_countries) AS production_countries,
                   @text(original_title) AS original_title, @text(overview) AS overview,
                   @text(tagline) AS tagline, @text(homepage) AS homepage, @text(imdb_id) AS imdb_id,
                   @text(poster_path) AS poster_path, @text(backdrop_path) AS backdrop_path)
 FROM $1)

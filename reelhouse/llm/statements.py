"""DuckDB reference queries for validating the Spark corpus jobs that can be expressed in SQL."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN place + 20 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
        passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS term FROM embeddings
), usable AS (
    SELECT vec_id FROM embeddings WHERE embedding IS NOT NULL
    EXCEPT SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x)
), impacts AS (
    SELECT vec_id, term, try_cast(floor(64 * x) AS BIGINT) AS impact FROM components JOIN usable USING (vec_id)
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.impact * c.impact) AS score
    FROM impacts q JOIN impacts c USING (term)
    WHERE q.vec_id % 20 = 0
    GROUP BY ALL
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(score, 0)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    LEFT JOIN products p ON p.query_id = q.vec_id AND p.vec_id = c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

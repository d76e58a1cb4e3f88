"""Reference DuckDB SQL that the tests use to compute expected query results."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS.format(_LOWER)} AS words FROM documents),
starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS start
    FROM texts WHERE len(words) > 0
),
shingles AS (SELECT DISTINCT doc_id, words[start : start + 2] AS shingle FROM starts),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT here, there FROM shared JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * shared.size >= 90 * (a.size + b.size - shared.size)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

WORD_COUNTS_AFTER_DEDUP = f"""
WITH
texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeated
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

"""DuckDB SQL reference implementations of three queries, written for clarity rather than speed."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place : place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, n_shingles, min(source) AS component_id, doc_id = min(source) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id AS source, b.vec_id AS target FROM usable AS a JOIN usable AS b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS source FROM embeddings
    UNION SELECT vec_id, target FROM reached JOIN links USING (source)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.source = vec_id) AS n_links,
    min(source) AS component_id, vec_id = min(source) AS kept
FROM reached GROUP BY vec_id
"""

REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS compared
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
), judged AS (
    SELECT *, compared <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY compared) >= 10 AS goes FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

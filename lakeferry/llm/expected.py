"""DuckDB reference queries for the parts of the training-data queries expressible in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])
           END AS shingles
    FROM split
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM entries AS one JOIN entries AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = member
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
-- The words per unit of weight, if all sources that fill up sooner than this one are full.
levels AS (
    SELECT (2 * sum(source_size) OVER later - 0.5::DOUBLE * sum(source_size) OVER ())
           / sum(weight) OVER later AS per_weight
    FROM sources
    WINDOW later AS (ORDER BY source_size / weight DESC ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               text,
               '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
               1
           ),
           lambda value: length(value) >= 8
       )) AS n_assign,
       len(regexp_extract_all(text, 'AKIA[A-Z0-9]{12,}')) AS n_access,
       len(regexp_extract_all(text, '[0-9a-f]{32,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

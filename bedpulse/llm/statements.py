"""Reference SQL for validating query results against DuckDB on small datasets."""

_ASCII_LOWER = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda start: array_to_string(words[start:start + 4], ' ')
    )) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM members x JOIN members y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
), components AS (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size
    FROM reached
    GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size
FROM sets JOIN components USING (doc_id)
"""

"""Naive DuckDB reference implementations of the :mod:`touchloom.llm.queries` expressible in SQL."""

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERED = f"translate(coalesce(text, ''), '{_CAPITALS}', '{_CAPITALS.lower()}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hash,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: '{_CAPITALS}234567'[
           1 + ((('0x' || substr(hash, 1 + i // 8 * 10, 10))::BIGINT >> 35 - i % 8 * 5) & 31)
       ]), '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(max(n_shingles), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

"""Reference queries (DuckDB dialect) for corpus results that plain SQL can fully express. Not optimised for scale."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[n : n + 2], ' ') FOR n IN range(1, greatest(2, len(words) - 1))]) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
        )
        JOIN sizes AS a ON a.doc_id = one
        JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
    ), reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON one = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reachable USING (doc_id)
    GROUP BY doc_id, n_shingles
"""

WEB_ARCHIVE_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
            max(page_id) OVER (PARTITION BY payload) AS last_copy
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
    SELECT page_id, payload_bytes, payload_digest,
        CASE WHEN payload_bytes >= 1000 AND page_id < last_copy THEN 'revisit' ELSE 'response' END AS record_type,
        CASE WHEN record_type = 'revisit' THEN last_copy END AS refers_to
    FROM payloads
"""

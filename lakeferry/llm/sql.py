"""DuckDB reference SQL for the expected results of corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compared
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY compared) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(compared) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY compared ORDER BY code_points DESC, doc_id NULLS FIRST)
"""

"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

TRUE_NEIGHBOURS = """
SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY 20 >= row_number() OVER (
    PARTITION BY q.vec_id ORDER BY list_dot_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) DESC, c.vec_id)
"""

MAXIMAL_CHATS = """
WITH rendered AS (
    SELECT conv_id,
        string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn) AS text
    FROM conversations GROUP BY conv_id)
SELECT min(conv_id) AS conv_id, count(*) AS copies, text FROM rendered shorter
WHERE NOT EXISTS (FROM rendered longer WHERE longer.text <> shorter.text AND starts_with(longer.text, shorter.text))
GROUP BY text
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS response FROM pages)
"""

"""Reference SQL (DuckDB dialect) for the document, vector-table and search jobs."""

from __future__ import annotations

from deskline.schema import STORED_DIM, STORED_ENCODER

DOCUMENTS_CTE = (
    "docs AS (SELECT file_id, path, replace(content, chr(13) || chr(10), chr(10)) AS text, modified_at "
    "FROM kb_files WHERE ends_with(path, '.md') AND NOT regexp_matches(path, '(^|/)\\.'))"
)

READ_DOCUMENTS_SQL = f"WITH {DOCUMENTS_CTE}\nSELECT file_id, path, text FROM docs"

DUPLICATE_DOCUMENTS_SQL = f"""
WITH {DOCUMENTS_CTE},
d AS (SELECT * FROM docs WHERE text <> ''),
g AS (SELECT text, count(*) AS group_size, min(file_id) AS keeper FROM d GROUP BY text HAVING count(*) > 1)
SELECT d.file_id, d.path, g.group_size, g.keeper FROM d JOIN g ON d.text = g.text
"""

READ_VECTOR_TABLE_SQL = f"""
SELECT chunk_id, file_id, path, chunk_no, chunk_text, embedding FROM kb_vectors
WHERE encoder = '{STORED_ENCODER}' AND dim = {STORED_DIM} AND embedding IS NOT NULL AND len(embedding) = {STORED_DIM}
"""

INDEX_STALENESS_REPORT_SQL = f"""
WITH {DOCUMENTS_CTE},
j AS (
  SELECT coalesce(d.file_id, v.file_id) AS file_id, d.file_id IS NOT NULL AS is_doc, d.path AS doc_path,
         d.modified_at, v.path AS vec_path, v.encoder, v.dim, v.embedding, v.indexed_at
  FROM kb_vectors v FULL OUTER JOIN docs d ON v.file_id = d.file_id
),
a AS (
  SELECT file_id, bool_or(is_doc) AS is_doc, max(doc_path) AS doc_path, max(modified_at) AS modified_at,
         count(vec_path) AS n_chunks,
         coalesce(bool_or(vec_path IS NOT NULL AND doc_path IS NOT NULL AND vec_path <> doc_path), false) AS moved,
         coalesce(bool_or(vec_path IS NOT NULL AND (encoder <> '{STORED_ENCODER}' OR dim <> {STORED_DIM}
                          OR embedding IS NULL OR len(embedding) <> {STORED_DIM})), false) AS bad_vector,
         min(indexed_at) AS first_indexed, min(vec_path) AS min_vec_path
  FROM j GROUP BY file_id
)
SELECT file_id,
       CASE WHEN is_doc THEN doc_path ELSE min_vec_path END AS path,
       CASE WHEN NOT is_doc THEN 'orphaned' WHEN n_chunks = 0 THEN 'missing' WHEN moved THEN 'moved'
            WHEN bad_vector THEN 'encoder' WHEN modified_at > first_indexed THEN 'stale' ELSE 'current' END AS status,
       n_chunks
FROM a
"""

# Exact k = 2 nearest corpus vectors of the first 20 vectors, by brute force.
KNN_JOIN_SQL = """
WITH q AS (SELECT vec_id AS query_id, embedding AS qe FROM embeddings WHERE vec_id < 20 AND embedding IS NOT NULL),
c AS (SELECT vec_id AS corpus_id, embedding AS ce FROM embeddings WHERE vec_id >= 20 AND embedding IS NOT NULL),
pairs AS (
  SELECT query_id, corpus_id,
         list_sum(list_transform(list_zip(qe, ce), lambda z: (z[1]::DOUBLE - z[2]::DOUBLE) * (z[1]::DOUBLE - z[2]::DOUBLE)))
           AS distance
  FROM q JOIN c ON len(qe) = len(ce)
)
SELECT query_id, rank, corpus_id, distance FROM (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(distance / 1e-9), corpus_id) AS INTEGER)
           AS rank, corpus_id, distance
  FROM pairs
) WHERE rank <= 2
"""

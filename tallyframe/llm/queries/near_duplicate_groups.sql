WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
  FROM documents
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:])[:greatest(len(w) - 4, 1)]) AS shingle
  FROM texts
), sizes AS MATERIALIZED (
  SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
  SELECT one, other FROM (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle IS NOT DISTINCT FROM b.shingle GROUP BY ALL
  ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
  WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, target) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n

WITH entries AS (
  SELECT list_name, entry_no, code AS written, replace(code, '.', '') AS bare,
         trim(coalesce(title, ''), ' ') AS name,
         if(list_name = 'cause', code NOT LIKE '%.%', code LIKE '%X%') AS is_parent
  FROM code_lists
  WHERE list_name IN ('cause', 'cause_old') AND code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY list_name, bare ORDER BY entry_no) = 1
), ranges AS (
  SELECT *, split_part(bare, '-', 1) AS low, split_part(bare, '-', 2) AS high
  FROM entries WHERE bare LIKE '%-%'
), codes AS (
  SELECT e.*, p.written || ': ' || p.name AS parent, p.name AS parent_name
  FROM (FROM entries WHERE bare NOT LIKE '%-%') e
  ASOF LEFT JOIN (FROM entries WHERE bare NOT LIKE '%-%' AND is_parent) p
    ON e.list_name = p.list_name AND e.entry_no >= p.entry_no
), titled AS (
  SELECT list_name, bare AS code, parent,
         CASE WHEN is_parent THEN NULL
              WHEN parent IS NOT NULL AND (
                SELECT bool_and(o.parent_name IS DISTINCT FROM c.parent_name) FROM codes o
                WHERE o.list_name = c.list_name AND o.name = c.name AND o.bare <> c.bare
                  AND NOT o.is_parent
              ) THEN written || ': ' || parent_name || ': ' || name
              ELSE written || ': ' || name END AS title
  FROM codes c
  UNION ALL
  SELECT 'cause', code, NULL, NULL
  FROM (SELECT chr((65 + n // 100)::INT) || lpad((n % 100)::VARCHAR, 2, '0') AS code FROM range(2600) t(n))
  WHERE EXISTS (FROM ranges WHERE list_name = 'cause' AND code BETWEEN low AND high)
    AND code NOT IN (SELECT bare[:3] FROM codes WHERE list_name = 'cause')
)
SELECT *, coalesce((
  SELECT list(written || ': ' || name ORDER BY entry_no) FROM ranges r
  WHERE r.list_name = t.list_name AND t.code[:3] BETWEEN low AND high
), []) AS categories
FROM titled t

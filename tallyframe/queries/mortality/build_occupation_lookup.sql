WITH entries AS (
  FROM code_lists WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY entry_no) = 1
), jobs AS (
  FROM entries WHERE list_name = 'job'
), titled AS (
  SELECT code, title,
         (SELECT title FROM jobs a WHERE a.code = j.code[:4]) AS family,
         (SELECT title FROM jobs a WHERE a.code = j.code[:3]) AS subgroup,
         (SELECT title FROM jobs a WHERE a.code = j.code[:2]) AS principal_subgroup,
         (SELECT title FROM jobs a WHERE a.code = j.code[:1]) AS major_group
  FROM jobs j WHERE length(code) = 6
)
SELECT 'current' AS scheme, * FROM titled
UNION ALL
SELECT 'crosswalk', e.code, t.* EXCLUDE (code)
FROM entries e JOIN titled t ON e.title = t.code WHERE list_name = 'job_crosswalk'
UNION ALL
SELECT 'short', code, title, NULL, NULL, NULL, (
  SELECT g.title FROM entries g
  WHERE g.list_name = 'job_short_group' AND g.code LIKE '%-%'
    AND e.code BETWEEN split_part(g.code, '-', 1) AND split_part(g.code, '-', 2)
  ORDER BY g.entry_no LIMIT 1)
FROM entries e WHERE list_name = 'job_short'

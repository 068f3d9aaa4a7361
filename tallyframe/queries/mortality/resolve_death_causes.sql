WITH known AS (
  SELECT replace(code, '.', '') AS bare, trim(title, ' ') AS title FROM code_lists
  WHERE list_name IN ('cause', 'cause_old') AND code NOT LIKE '%-%'
  QUALIFY row_number() OVER (PARTITION BY bare ORDER BY entry_no) = 1
), pieces AS (
  SELECT death, cause_line,
         trim(unnest(string_split(upper(replace(regexp_replace(cell, '\*', ''), '.', '')), '*')[:room]), ' ')
           AS piece
  FROM (SELECT *, row_number() OVER () AS death FROM death_records), LATERAL (VALUES
    ('a', coalesce(nullif(linhaa, ''), causabas), 4), ('b', linhab, 4), ('other', linhaii, 6)
  ) AS line(cause_line, cell, room)
)
SELECT cause_line,
       CASE WHEN own.bare IS NOT NULL THEN 'exact' WHEN parent.bare IS NOT NULL THEN 'parent'
            ELSE 'unmatched' END AS match_rule,
       coalesce(own.bare, parent.bare) AS code, if(own.bare IS NULL, parent.title, own.title) AS title,
       count(*) AS mentions, count(DISTINCT death) AS deaths
FROM pieces
LEFT JOIN known own ON own.bare = piece
LEFT JOIN known parent ON parent.bare = piece[:3]
WHERE piece <> ''
GROUP BY ALL

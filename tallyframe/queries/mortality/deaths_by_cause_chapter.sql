WITH deaths AS MATERIALIZED (
  SELECT row_number() OVER () AS death, coalesce(nullif(linhaa, ''), causabas) AS cell,
         coalesce(nullif(codmunres, ''), nullif(munires, '')) AS municipality_code
  FROM death_records
), pieces AS (
  SELECT death,
         trim(unnest(string_split(upper(replace(regexp_replace(cell, '\*', ''), '.', '')), '*')[:4]), ' ')[:3]
           AS category
  FROM deaths
), chapters AS (
  SELECT category, arg_min(code || ': ' || trim(coalesce(title, ''), ' '), entry_no) AS chapter
  FROM (SELECT DISTINCT category FROM pieces WHERE regexp_full_match(category, '[A-Z0-9]\d\d'))
  JOIN code_lists ON category BETWEEN split_part(code, '-', 1) AND split_part(code, '-', 2)
  WHERE list_name IN ('cause', 'cause_old') AND code LIKE '%-%'
  GROUP BY ALL
)
SELECT municipality_code, chapter, count(*) AS deaths
FROM deaths
LEFT JOIN (SELECT DISTINCT death, chapter FROM pieces JOIN chapters USING (category)) USING (death)
GROUP BY ALL

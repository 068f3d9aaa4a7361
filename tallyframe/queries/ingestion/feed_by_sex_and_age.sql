WITH cells AS (
  SELECT nullif(trim(regexp_replace(COLUMNS('^(sex|age_group)$'),
                                    '[^\pL\pM\pN\pP\pS ]', '', 'g'), ' '), ''),
         trim(report_date, ' ') AS written_date,
         trim(replace(replace(val, ',', ''), '%', ''), ' ') AS written_value,
         trim(regexp_replace(strip_accents(lower(field)), '[^a-z0-9]+', '_', 'g'), '_') AS slug
  FROM feed_rows
), spellings AS (
  SELECT list_name, code, nullif(title, '') AS title FROM code_lists
  QUALIFY entry_no = max(entry_no) OVER (PARTITION BY list_name, code)
)
SELECT 'feed_' || slug AS field, s.title AS sex, a.title AS age_group,
       sum(try_cast(written_value AS DOUBLE)) AS total
FROM cells
LEFT JOIN spellings s ON s.list_name = 'sex' AND s.code = cells.sex
LEFT JOIN spellings a ON a.list_name = 'age_group' AND a.code = cells.age_group
WHERE slug <> '' AND regexp_full_match(written_value, '-?\d+(\.\d+)?')
  AND regexp_full_match(written_date, '\d{4}(-\d\d){0,2}|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}')
  AND try_strptime(written_date, ['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y', '%Y-%m', '%Y']) IS NOT NULL
GROUP BY ALL

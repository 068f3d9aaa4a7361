WITH entries AS (
  FROM code_lists WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY entry_no) = 1
), jobs AS (
  FROM entries WHERE list_name = 'job'
), titles AS (
  SELECT 1 AS attempt, 'current' AS rule, code, title FROM jobs WHERE regexp_full_match(code, '\d{6}')
  UNION ALL
  SELECT 2, 'crosswalk', e.code, j.title FROM entries e JOIN jobs j ON e.title = j.code
  WHERE e.list_name = 'job_crosswalk' AND regexp_full_match(j.code, '\d{6}')
  UNION ALL
  SELECT 3, 'short', code, title FROM entries WHERE list_name = 'job_short'
  UNION ALL
  SELECT 4, 'truncated', code || lpad(n::VARCHAR, 2, '0'), title FROM entries, range(100) t(n)
  WHERE list_name = 'job_short' AND length(code) = 3
), deaths AS (
  SELECT nullif(regexp_extract(coalesce(nullif(ocup, ''), ocupacao), '^\d+$'), '') AS code, sexo
  FROM death_records
)
SELECT if(code IS NULL, 'none', coalesce(rule, 'unknown')) AS match_rule,
       if(code IS NOT NULL AND rule IS NULL, 'unknown', title) AS occupation,
       nullif(sexo, '') AS sex_code, count(*) AS deaths
FROM deaths
LEFT JOIN (FROM titles QUALIFY attempt = min(attempt) OVER (PARTITION BY code)) USING (code)
GROUP BY ALL

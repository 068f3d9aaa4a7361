WITH cases AS (
  SELECT nullif(trim(co_mun_res, ' '), '') AS code, uti, evolucao,
         list_where(['asma', 'cardiopati', 'diabetes', 'obesidade', 'renal'],
                    [flag IS NOT DISTINCT FROM '1'
                     FOR flag IN [asma, cardiopati, diabetes, obesidade, renal]]) AS factors
  FROM case_reports
  WHERE try_strptime(regexp_extract(dt_sin_pri, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y') IS NOT NULL
), hits AS (
  SELECT code, nullif(state, '') AS state,
         CASE WHEN code_short = code THEN 1 WHEN code_long = code THEN 2
              WHEN code_short = if(code LIKE '53%', '530010', code[:2] || '0000') THEN 3
         END AS attempt
  FROM (SELECT DISTINCT code FROM cases), gazetteer
  WHERE attempt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY attempt, entry_no DESC) = 1
), counted AS (
  SELECT *, unnest(if(len(factors) > 0, factors, [NULL])) AS risk_factor, false AS is_total
  FROM cases
  UNION ALL
  SELECT *, NULL, true FROM cases
)
SELECT state, risk_factor, is_total, count(*) AS cases,
       count(*) FILTER (uti = '1') / count(*) AS icu_share,
       count(*) FILTER (evolucao IN ('2', '3', '4')) / count(*) AS fatality
FROM counted LEFT JOIN hits USING (code)
GROUP BY ALL

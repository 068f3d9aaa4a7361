WITH cases AS (
  SELECT COLUMNS(lambda c: c NOT LIKE 'dt\_%' ESCAPE '\'),
         try_strptime(regexp_extract(COLUMNS('^dt_.*'), '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
  FROM case_reports
), judged AS (
  SELECT nullif(co_mun_res, '') AS municipality_code, dt_evoluca AS real_date,
         coalesce(classi_fin, '') AS code, coalesce(pcr_sars2 = '1', false) AS positive,
         ['investigation', 'influenza', 'other_virus', 'other_agent', 'unspecified', 'covid'] AS rules,
         [code IN ('', '0'), code = '1' AND NOT positive, code = '2' AND NOT positive,
          code = '3' AND NOT positive, code = '4' AND NOT positive, code = '5' OR positive] AS met
  FROM cases
  WHERE dt_sin_pri IS NOT NULL AND dt_evoluca BETWEEN '2019-01-01' AND '2021-12-31'
)
SELECT municipality_code, real_date, list_where(rules, met)[-1] AS classification,
       rules[i] || '_by_outcome_date' AS field, count(*) FILTER (met[i]) AS val
FROM judged, range(1, 7) AS rule(i)
WHERE list_bool_or(met)
GROUP BY ALL

WITH cases AS (
  SELECT COLUMNS(lambda c: c NOT LIKE 'dt\_%' ESCAPE '\'),
         try_strptime(regexp_extract(COLUMNS('^dt_.*'), '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
  FROM case_reports
), aged AS (
  SELECT *, greatest(try_cast(regexp_extract(trim(nu_idade_n, ' '), '^[-+]?\d+$') AS HUGEINT), 0) // 10 * 10
              AS decade
  FROM cases WHERE dt_sin_pri IS NOT NULL
), wide AS (
  SELECT dt_sin_pri AS real_date, nullif(co_mun_res, '') AS municipality_code, nullif(cs_sexo, '') AS sex,
         if(decade >= 80, '80+', decade || '-' || decade + 9) AS age_group,
         concat_ws('|', if(asma = '1', 'asma', NULL), if(cardiopati = '1', 'cardiopati', NULL),
                   if(diabetes = '1', 'diabetes', NULL), if(obesidade = '1', 'obesidade', NULL),
                   if(renal = '1', 'renal', NULL)) AS risk_factors,
         count(*) AS cases,
         count(*) FILTER (uti = '1') AS icu,
         count(*) FILTER (hospital = '1' OR evolucao = '2') AS hospitalized,
         count(*) FILTER (evolucao IN ('2', '3', '4')) AS died,
         count(*) FILTER (classi_fin = '5' OR pcr_sars2 = '1') AS covid,
         count(*) FILTER (classi_fin = '1' AND pcr_sars2 IS DISTINCT FROM '1') AS influenza,
         count(*) FILTER (coalesce(classi_fin, '') IN ('', '0')) AS investigation
  FROM aged GROUP BY ALL
)
UNPIVOT wide ON cases, icu, hospitalized, died, covid, influenza, investigation INTO NAME field VALUE val

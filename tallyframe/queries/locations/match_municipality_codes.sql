WITH codes AS (
  SELECT source, nullif(trim(code, ' '), '') AS municipality_code, count(*) AS records
  FROM (SELECT 'cases' AS source, co_mun_res AS code FROM case_reports
        UNION ALL SELECT 'deaths', coalesce(nullif(codmunres, ''), munires) FROM death_records)
  GROUP BY ALL
), hits AS (
  SELECT municipality_code, entry_no, nullif(region, '') AS region, nullif(state, '') AS state,
         nullif(district, '') AS district, nullif(municipality, '') AS municipality,
         CASE WHEN code_short = municipality_code THEN 1 WHEN code_long = municipality_code THEN 2
              WHEN code_short = if(municipality_code LIKE '53%', '530010', municipality_code[:2] || '0000')
              THEN 3 END AS attempt
  FROM (SELECT DISTINCT municipality_code FROM codes), gazetteer
  WHERE attempt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY municipality_code ORDER BY attempt, entry_no DESC) = 1
)
SELECT source, municipality_code,
       coalesce(['short', 'long', 'fallback'][attempt], 'unmatched') AS match_rule,
       region, state, district, municipality, records
FROM codes LEFT JOIN hits USING (municipality_code)

WITH cases AS (
  SELECT COLUMNS(lambda c: c NOT LIKE 'dt\_%' ESCAPE '\'),
         try_strptime(regexp_extract(COLUMNS('^dt_.*'), '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
  FROM case_reports
), daily AS (
  SELECT nullif(sg_uf, '') AS state, nullif(cs_sexo, '') AS sex, dt_sin_pri AS onset, count(*) AS new
  FROM cases WHERE dt_sin_pri IS NOT NULL GROUP BY ALL
)
SELECT state, sex, onset AS real_date, 'new_cases' AS field, new AS val FROM daily
UNION ALL
SELECT state, sex, real_date, 'cumulative_cases', sum(new)::BIGINT
FROM (SELECT *, onset + unnest(range((SELECT max(onset) FROM daily) - onset + 1))::INT AS real_date FROM daily)
GROUP BY ALL

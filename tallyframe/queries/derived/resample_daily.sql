WITH reports AS (
  SELECT field, nullif(COLUMNS('^(region|state|district|municipality|facility)$'), ''),
         sum(val) AS val, real_date AS reported_on
  FROM indicator_facts WHERE source = 'census' GROUP BY ALL
), spans AS (
  SELECT *, least(DATE '2022-01-01', lead(reported_on) OVER (
              PARTITION BY field, region, state, district, municipality, facility ORDER BY reported_on
            )) - reported_on AS days
  FROM reports
)
SELECT field, region, state, district, municipality, facility,
       reported_on + unnest(range(if(field = 'population' AND days > 0, days, 1)))::INT AS real_date,
       val, reported_on
FROM spans

WITH reports AS (
  SELECT nullif(COLUMNS('^(region|state|district|municipality|facility)$'), ''), real_date, sum(val) AS val
  FROM indicator_facts WHERE field = 'population' GROUP BY ALL
), spans AS (
  SELECT *, least(DATE '2022-01-01', lead(real_date) OVER (
              PARTITION BY region, state, district, municipality, facility ORDER BY real_date
            )) - real_date AS days
  FROM reports
), daily AS (
  SELECT state, real_date + unnest(range(days))::INT AS day, val AS people, NULL::DOUBLE AS ill FROM spans
  UNION ALL
  SELECT nullif(state, ''), real_date, NULL, val FROM indicator_facts WHERE field = 'cases'
)
SELECT state, date_trunc('month', day)::DATE AS month_start,
       sum(people) / (max(day) FILTER (people IS NOT NULL) - min(day) FILTER (people IS NOT NULL) + 1)
         AS population,
       sum(ill) AS cases, 100000 * coalesce(cases, 0) / nullif(population, 0) AS per_100k
FROM daily WHERE day BETWEEN '2020-01-01' AND '2021-12-31'
GROUP BY state, month_start

WITH weekly AS (
  SELECT nullif(region, '') AS region, nullif(state, '') AS state, district,
         date_trunc('week', real_date)::DATE AS week_start, sum(val) AS cases
  FROM indicator_facts
  WHERE field = 'cases' AND district <> '' AND real_date BETWEEN '2020-01-01' AND '2021-12-31'
  GROUP BY ALL
), top AS (
  SELECT region, state, district, sum(cases) AS total_cases,
         row_number() OVER (ORDER BY total_cases DESC, region NULLS FIRST, state NULLS FIRST, district)::INT
           AS series_no
  FROM weekly GROUP BY region, state, district QUALIFY series_no <= 5
), weeks AS (
  SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
  FROM weekly
)
SELECT series_no, weeks.week_start, top.region, top.state, top.district, cases,
       if(count(cases) OVER seven = 7, avg(cases) OVER seven, NULL) AS rolling_avg, total_cases
FROM top CROSS JOIN weeks
LEFT JOIN weekly w ON w.region IS NOT DISTINCT FROM top.region AND w.state IS NOT DISTINCT FROM top.state
  AND w.district = top.district AND w.week_start = weeks.week_start
WINDOW seven AS (PARTITION BY series_no ORDER BY weeks.week_start ROWS 6 PRECEDING)

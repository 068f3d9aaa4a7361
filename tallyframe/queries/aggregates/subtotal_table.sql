WITH facts AS (
  SELECT state, year(real_date)::INT AS calendar_year, nullif(sex, '') AS sex, field, val, patient_id
  FROM indicator_facts WHERE state <> ''
)
SELECT state, calendar_year, sex,
       CASE grouping(state, calendar_year, sex)
         WHEN 1 THEN 'sex' WHEN 3 THEN 'calendar_year' WHEN 7 THEN 'state' END AS total_of,
       sum(val) FILTER (field = 'tests') AS tests, sum(val) FILTER (field = 'positives') AS positives,
       coalesce(positives, 0) / nullif(tests, 0) AS positivity,
       if(tests IS NULL, NULL, count(DISTINCT patient_id) FILTER (field = 'tests')) AS patients
FROM facts
GROUP BY ROLLUP (state, calendar_year, sex)

WITH totals AS (
  SELECT nullif(state, '') AS state, year(real_date)::INT AS calendar_year, patient_id,
         sum(if(field = 'tests', val, 0)) AS tests, sum(if(field = 'positives', val, 0)) AS positives,
         sum(if(field = 'hospitalized', val, 0)) AS hospitalized,
         sum(if(field = 'vaccinated', val, 0)) AS vaccinated
  FROM indicator_facts
  WHERE patient_id IS NOT NULL AND field IN ('tests', 'positives', 'hospitalized', 'vaccinated')
  GROUP BY ALL
)
SELECT state, calendar_year, count(*) AS patients, count(*) FILTER (tests >= 2) AS retested,
       count(*) FILTER (tests > 0 AND positives * 2 > tests) AS mostly_positive,
       count(*) FILTER (hospitalized >= 1 AND vaccinated = 0) AS severe_unvaccinated
FROM totals GROUP BY ALL

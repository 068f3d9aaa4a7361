WITH members AS (
  SELECT nullif(f.state, '') AS state, grouping(nullif(f.state, '')) = 1 AS is_total,
         bool_or(field = 'positives') AS p, bool_or(field = 'hospitalized') AS h,
         bool_or(field = 'vaccinated') AS v
  FROM indicator_facts f
  WHERE patient_id IS NOT NULL AND val > 0 AND field IN ('positives', 'hospitalized', 'vaccinated')
  GROUP BY patient_id, ROLLUP (nullif(f.state, ''))
)
SELECT state, is_total, count(*) AS any_cohort, count(*) FILTER (p) AS positive,
       count(*) FILTER (p AND h) AS positive_and_hospitalized,
       count(*) FILTER ((p OR h) AND NOT v) AS ill_not_vaccinated
FROM members GROUP BY ALL

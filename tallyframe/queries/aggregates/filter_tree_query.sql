SELECT nullif(f.region, '') AS region, nullif(state, '') AS state, field, sum(val) AS total,
       count(*) AS facts
FROM indicator_facts f
WHERE field IN ('cases', 'tests', 'visits')
  AND (real_date BETWEEN '2020-03-01' AND '2020-12-31' OR real_date BETWEEN '2021-06-01' AND '2021-12-31')
  AND sex IS DISTINCT FROM 'male'
  AND coalesce(age_group, '') IN ('60-69', '70-79', '80+', '')
  AND (f.region = 'Corvanda' OR (f.region = 'Belquira' AND district = 'Zona 2')) IS NOT TRUE
  AND regexp_matches(facility, '^(Hospital|CLINICA) ') IS NOT TRUE
GROUP BY ALL

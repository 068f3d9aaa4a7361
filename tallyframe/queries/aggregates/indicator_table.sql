SELECT nullif(COLUMNS('^(region|state|district|municipality)$'), ''),
       date_trunc('quarter', real_date)::DATE AS quarter_start,
       sum(val) FILTER (field = 'tests') AS tests,
       sum(val) FILTER (field = 'positives') AS positives,
       sum(if(field = 'positives', val, 0)) / nullif(sum(val) FILTER (field = 'tests'), 0) AS positivity,
       sum(if(field = 'positives' AND sex = 'female', val, 0))
         / nullif(sum(val) FILTER (field = 'tests' AND sex = 'female'), 0) AS female_positivity,
       sum(val) FILTER (field IN ('doses_first', 'doses_second')) AS doses
FROM indicator_facts
WHERE real_date BETWEEN '2020-01-01' AND '2021-12-31'
  AND field IN ('tests', 'positives', 'doses_first', 'doses_second')
GROUP BY ALL

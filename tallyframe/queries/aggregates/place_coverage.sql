WITH known AS (
  SELECT DISTINCT [nullif(region, ''), nullif(state, ''), nullif(district, ''), municipality] AS path
  FROM gazetteer WHERE municipality != ''
), facts AS (
  SELECT field, date_trunc('month', real_date)::DATE AS month_start, val,
         [nullif(region, ''), nullif(state, ''), nullif(district, ''), nullif(municipality, '')] AS path
  FROM indicator_facts
)
SELECT CASE grouping(field, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'field' ELSE 'all' END AS group_level,
       field, month_start,
       count(DISTINCT f.path[:2]) FILTER (f.path[2] IS NOT NULL) AS states,
       count(DISTINCT f.path[:3]) FILTER (f.path[3] IS NOT NULL) AS districts,
       count(DISTINCT f.path) FILTER (f.path[4] IS NOT NULL) AS municipalities,
       if(max(val) > 0, count(DISTINCT f.path) FILTER (f.path[4] IS NOT NULL AND val > 0), NULL) AS affected,
       count(DISTINCT known.path) / (SELECT nullif(count(*), 0) FROM known) AS coverage
FROM facts f LEFT JOIN known ON f.path IS NOT DISTINCT FROM known.path
GROUP BY ROLLUP (field, month_start) HAVING count(*) > 0

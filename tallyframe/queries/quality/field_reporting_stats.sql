WITH facts AS (
  SELECT real_date, source, field,
         nullif(COLUMNS('^(region|state|district|municipality|facility|age_group|sex)$'), '')
  FROM indicator_facts
)
SELECT CASE grouping(source, field, state)
         WHEN 0 THEN 'state' WHEN 1 THEN 'field' WHEN 3 THEN 'source' ELSE 'all' END AS group_level,
       source, field, state, count(*) AS facts, count(DISTINCT f) AS stored_rows,
       count(DISTINCT real_date) AS report_dates, min(real_date) AS first_date, max(real_date) AS last_date
FROM facts f
GROUP BY ROLLUP (source, field, state)

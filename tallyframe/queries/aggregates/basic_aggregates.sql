WITH facts AS (
  SELECT real_date, source, field, val,
         nullif(COLUMNS('^(region|state|district|municipality|facility|age_group|sex)$'), '')
  FROM indicator_facts
)
SELECT field, state, year(real_date)::INT AS calendar_year, sum(val) AS total, count(*) AS facts,
       avg(val) AS average, min(stored_sum) AS min_stored, max(stored_sum) AS max_stored,
       max(val) AS max_single, min(real_date) AS first_date, max(real_date) AS last_date
FROM (SELECT *, sum(val) OVER (PARTITION BY real_date, source, field, region, state, district,
                               municipality, facility, age_group, sex) AS stored_sum FROM facts)
GROUP BY ALL

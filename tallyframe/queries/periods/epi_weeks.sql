WITH weeks AS (
  SELECT scheme, real_date - if(scheme = 'WHO', isodow(real_date) - 1, dayofweek(real_date))::INT AS week_start,
         nullif(state, '') AS state, field, sum(val) AS total
  FROM indicator_facts, unnest(['WHO', 'CDC']) AS schemes(scheme)
  WHERE field IN ('cases', 'fever_cases', 'measles_cases')
  GROUP BY ALL
)
SELECT scheme, week_start, state, field,
       (year(week_start + 6) - (week_start + 6 < make_date(year(week_start + 6), 1, 4))::INT)::INT AS epi_year,
       ((week_start + 6 - make_date(epi_year, 1, 4)) // 7 + 1)::INT AS epi_week, total
FROM weeks

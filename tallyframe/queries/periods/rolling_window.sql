WITH sums AS (
  SELECT nullif(facility, '') AS facility, date_trunc('week', real_date)::DATE AS week_start, sum(val) AS val
  FROM indicator_facts
  WHERE field = 'fever_cases' AND real_date BETWEEN '2020-01-01' AND '2021-12-31' GROUP BY ALL
), weeks AS (
  SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
  FROM sums
)
SELECT f.facility, weeks.week_start, val,
       if(count(val) OVER w = 7, sum(val) OVER w, NULL) AS rolling_sum,
       if(count(val) OVER w = 7, avg(val) OVER w, NULL) AS rolling_avg,
       if(count(val) OVER w = 7, min(val) OVER w, NULL) AS rolling_min,
       if(count(val) OVER w = 7, max(val) OVER w, NULL) AS rolling_max
FROM (SELECT DISTINCT facility FROM sums) f CROSS JOIN weeks
LEFT JOIN sums s ON s.facility IS NOT DISTINCT FROM f.facility AND s.week_start = weeks.week_start
WINDOW w AS (PARTITION BY f.facility ORDER BY weeks.week_start ROWS 6 PRECEDING)

WITH sums AS (
  SELECT nullif(facility, '') AS facility, date_trunc('month', real_date)::DATE AS month_start,
         sum(val) AS val
  FROM indicator_facts
  WHERE field = 'doses_first' AND real_date BETWEEN '2020-01-01' AND '2021-12-31' GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM sums
), grid AS (
  SELECT f.facility, months.month_start, val
  FROM (SELECT DISTINCT facility FROM sums) f CROSS JOIN months
  LEFT JOIN sums s ON s.facility IS NOT DISTINCT FROM f.facility AND s.month_start = months.month_start
)
SELECT facility, month_start, val, sum(v) OVER w AS cumulative,
       avg(v) OVER (w ROWS 2 PRECEDING) AS moving_avg, v - lag(v, 1, 0) OVER w AS change,
       v / nullif(sum(v) OVER (PARTITION BY month_start), 0) AS share_of_month,
       v / nullif(sum(v) OVER (), 0) AS share_of_all
FROM (SELECT *, coalesce(val, 0) AS v FROM grid)
WINDOW w AS (PARTITION BY facility ORDER BY month_start)

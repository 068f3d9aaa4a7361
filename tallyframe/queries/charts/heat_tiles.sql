WITH sums AS (
  SELECT facility, date_trunc('month', real_date)::DATE AS month_start, sum(val) AS val
  FROM indicator_facts
  WHERE field = 'stockout_days' AND facility <> '' AND real_date BETWEEN '2020-01-01' AND '2021-12-31'
  GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM sums
), grid AS (
  SELECT f.facility, months.month_start, val
  FROM (SELECT DISTINCT facility FROM sums) f CROSS JOIN months
  LEFT JOIN sums s ON s.facility IS NOT DISTINCT FROM f.facility AND s.month_start = months.month_start
)
SELECT facility, row_number() OVER (ORDER BY sum(val) DESC, facility) AS row_no, sum(val) AS total,
       list(month_start ORDER BY month_start) AS months, list(val ORDER BY month_start) AS tile_values
FROM grid GROUP BY facility

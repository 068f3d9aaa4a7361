WITH points AS (
  SELECT field, sum(val) AS val FROM indicator_facts WHERE facility <> ''
  GROUP BY field, facility, date_trunc('month', real_date)
)
SELECT field, count(*) AS points, count(*) FILTER (val <> 0) AS nonzero, sum(val) AS total, avg(val) AS mean,
       min(val) AS smallest, max(val) AS largest, var_pop(val) AS variance, stddev_pop(val) AS deviation,
       quantile_cont(val, 0.25) AS q1, quantile_cont(val, 0.5) AS median, quantile_cont(val, 0.75) AS q3
FROM points GROUP BY field

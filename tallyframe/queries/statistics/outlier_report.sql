WITH reports AS (
  SELECT field, facility, sum(val) AS val, (sum(val) * 10000)::HUGEINT AS whole FROM indicator_facts
  WHERE facility <> '' AND source IN ('routine', 'logistics', 'surveillance', 'hospital')
  GROUP BY field, facility, real_date
), scaled AS (
  -- Both are multiplied by the squared number of reports, which keeps them whole numbers.
  SELECT *, whole * count(*) OVER w - sum(whole) OVER w AS distance,
         count(*) OVER w * sum(whole * whole) OVER w - sum(whole) OVER w * sum(whole) OVER w AS variance
  FROM reports WINDOW w AS (PARTITION BY field, facility)
)
SELECT field, facility, count(*) AS reports, avg(val) AS mean, stddev_pop(val) AS deviation,
       count(*) FILTER (distance * distance >= 4 * variance AND distance * distance < 9 * variance) AS moderate,
       count(*) FILTER (variance > 0 AND distance * distance >= 9 * variance) AS extreme,
       (moderate + extreme) / count(*) AS outlier_share
FROM scaled GROUP BY field, facility

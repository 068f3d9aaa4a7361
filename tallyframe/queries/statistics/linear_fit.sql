WITH points AS (
  SELECT nullif(region, '') AS region, facility, sum(val) FILTER (field = 'visits') AS x,
         sum(val) FILTER (field = 'doses_first') AS y
  FROM indicator_facts WHERE facility <> '' GROUP BY ALL
)
SELECT region, grouping(region) = 1 AS is_total, count(*) AS points,
       if(count(DISTINCT x) > 1, round(regr_slope(y, x), 9), NULL) AS slope,
       if(count(DISTINCT x) > 1, round(regr_intercept(y, x), 9), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, round(corr(y, x) ** 2, 9), NULL) AS r2
FROM points WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ROLLUP (region) HAVING count(*) > 0

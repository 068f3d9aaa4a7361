WITH points AS (
  SELECT field, facility, nullif(region, '') AS region, date_trunc('month', real_date)::DATE AS month_start,
         sum(val) AS val
  FROM indicator_facts WHERE source = 'routine' AND facility <> '' GROUP BY ALL
), boxes AS (
  SELECT field, region, count(*) AS n, list(val ORDER BY val) AS sorted,
         sorted[if(n < 4, 1, (n + 2) // 4 + 1)] AS q1,
         sorted[if(n < 4, n // 2, (n + 1) // 2) + 1] AS median,
         sorted[if(n < 4, n, (3 * n + 2) // 4 + 1)] AS q3
  FROM points GROUP BY field, region
), judged AS (
  SELECT p.*, q1, median, q3, val BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
  FROM points p JOIN boxes b ON p.field = b.field AND p.region IS NOT DISTINCT FROM b.region
)
SELECT field, region, count(*) AS points, min(val) FILTER (inside) AS whisker_low, q1, median, q3,
       max(val) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY ALL

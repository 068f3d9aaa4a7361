WITH points AS (
  SELECT field, sum(val) AS val FROM indicator_facts WHERE source = 'routine' AND facility <> ''
  GROUP BY field, facility, date_trunc('month', real_date)
), boxes AS (
  SELECT field, count(*) AS n, list(val ORDER BY val) AS sorted,
         sorted[(n + 2) // 4 + 1] AS q1, sorted[(3 * n + 2) // 4 + 1] AS q3, q3 - q1 AS iqr
  FROM points GROUP BY field
), inside AS (
  SELECT field, val, iqr FROM points JOIN boxes USING (field)
  WHERE n >= 4 AND iqr > 0 AND val BETWEEN q1 - 1.5 * iqr AND q3 + 1.5 * iqr
), grids AS (
  SELECT field, min(val) AS low, max(val) AS high,
         floor((high - low) / (2 * iqr / cbrt(count(*))) + 0.5)::INT AS k
  FROM inside GROUP BY field, iqr
), counts AS (
  SELECT field, floor((val - low) * k / (high - low))::INT + 1 AS bin_no, count(*) AS found
  FROM inside JOIN grids USING (field) GROUP BY ALL
)
SELECT field, bin_no, coalesce(found, 0) AS points,
       CASE bin_no WHEN 0 THEN low WHEN k + 1 THEN high
            ELSE round(low + (bin_no - 0.5) * (high - low) / k, 9) END AS bin_value
FROM (SELECT *, unnest(range(k + 2))::INT AS bin_no FROM grids) LEFT JOIN counts USING (field, bin_no)

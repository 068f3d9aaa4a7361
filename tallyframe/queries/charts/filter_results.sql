WITH result AS (
  SELECT facility, sum(val) FILTER (field = 'visits') AS visits,
         sum(val) FILTER (field = 'doses_first') AS doses_first,
         sum(val) FILTER (field = 'births') AS births,
         sum(val) FILTER (field = 'stockout_days') AS stockout_days
  FROM indicator_facts WHERE facility <> '' GROUP BY facility
), busy AS (
  FROM result WHERE births IS NOT NULL AND stockout_days BETWEEN 1 AND 40
  QUALIFY visits > sum(visits) OVER () / count(*) OVER ()
), vaccinating AS (
  FROM busy QUALIFY (doses_first <= quantile_cont(doses_first, 0.25) OVER ()) IS NOT TRUE
)
SELECT * FROM vaccinating QUALIFY rank() OVER (ORDER BY births DESC) <= 10

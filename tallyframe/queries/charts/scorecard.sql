WITH result AS (
  SELECT facility, sum(val) FILTER (field = 'stockout_days') AS v
  FROM indicator_facts WHERE facility <> '' AND field IN ('visits', 'stockout_days') GROUP BY facility
)
SELECT facility, v AS stockout_days,
       if(v IS NULL, 0, (rank() OVER (ORDER BY v NULLS LAST) - 1) / count(v) OVER ()) AS scorecard_rank,
       CASE WHEN v IS NULL THEN 'no_data' WHEN v = 0 THEN 'zero'
            WHEN rank() OVER (ORDER BY v NULLS LAST) <= 10 THEN 'lowest_ten'
            WHEN v > quantile_cont(v, 0.75) OVER () THEN 'top_quartile'
            WHEN v > sum(v) OVER () / count(*) OVER () THEN 'above_average'
            WHEN v < sum(v) OVER () / count(*) OVER () THEN 'below_average' END AS label
FROM result

WITH facts AS (
  SELECT date_trunc('quarter', real_date)::DATE AS quarter_start, group_level,
         if(group_level <> 'all', nullif(state, ''), NULL) AS state,
         if(group_level = 'facility', nullif(facility, ''), NULL) AS facility, real_date, val
  FROM indicator_facts, unnest(['facility', 'state', 'all']) AS levels(group_level)
  WHERE field = 'stock_on_hand'
)
SELECT quarter_start, group_level, state, facility, real_date AS last_date, sum(val) AS stock,
       count(*) AS facts, avg(val) AS average, min(val) AS smallest, max(val) AS largest
FROM (FROM facts
      QUALIFY real_date = max(real_date) OVER (PARTITION BY quarter_start, group_level, state, facility))
GROUP BY ALL

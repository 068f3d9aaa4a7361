WITH placed AS (
  SELECT depth::INT AS depth, if(depth > 0, nullif(region, ''), NULL) AS r,
         if(depth > 1, date_trunc('month', real_date)::DATE, NULL) AS month_start,
         if(depth > 2, nullif(state, ''), NULL) AS s, field, val, real_date,
         [coalesce(region, ''), strftime(real_date, '%Y-%m'), coalesce(state, '')][depth + 1] AS child
  FROM indicator_facts, range(4) AS levels(depth)
  WHERE field IN ('doses_first', 'stock_on_hand')
), dated AS (
  SELECT *, max(if(field = 'stock_on_hand', real_date, NULL)) OVER (PARTITION BY depth, r, month_start, s)
    AS latest
  FROM placed
)
SELECT depth, r AS region, month_start, s AS state,
       sum(val) FILTER (field = 'doses_first') AS doses_first,
       sum(val) FILTER (field = 'stock_on_hand' AND real_date = latest) AS stock,
       count(DISTINCT child) AS children
FROM dated GROUP BY ALL

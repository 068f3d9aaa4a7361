WITH facts AS (
  SELECT nullif(facility, '') AS facility, date_trunc('quarter', real_date)::DATE AS quarter_start, val,
         date_trunc('month', real_date) = quarter_start AS opening,
         date_trunc('month', real_date) = least(quarter_start + INTERVAL 2 MONTH, DATE '2021-11-01') AS closing
  FROM indicator_facts
  WHERE field = 'stock_on_hand' AND real_date BETWEEN '2020-01-01' AND '2021-12-31'
)
SELECT facility, quarter_start, sum(val) FILTER (opening) AS opening_stock,
       sum(val) FILTER (closing) AS closing_stock
FROM facts WHERE opening OR closing
GROUP BY ALL

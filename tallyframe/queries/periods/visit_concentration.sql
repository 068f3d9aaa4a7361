WITH monthly AS (
  SELECT nullif(state, '') AS state, nullif(facility, '') AS facility,
         date_trunc('month', real_date)::DATE AS month_start, sum(val) AS visits
  FROM indicator_facts WHERE field = 'visits' GROUP BY ALL
)
SELECT *, sum(visits) OVER busiest AS cumulative, cumulative / nullif(sum(visits) OVER (), 0) AS share_reached,
       avg(visits) OVER (busiest ROWS 9 PRECEDING) AS moving_avg, visits - lag(visits, 1, 0) OVER busiest AS step
FROM monthly
WINDOW busiest AS (ORDER BY visits DESC, state, facility, month_start)

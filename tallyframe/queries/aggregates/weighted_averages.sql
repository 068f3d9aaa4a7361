WITH sums AS (
  SELECT nullif(facility, '') AS facility, year(real_date)::INT AS calendar_year,
         sum(val) FILTER (field = 'wait_minutes') AS waited, sum(val) FILTER (field = 'visits') AS visits,
         sum(val) FILTER (field = 'beds_occupied') AS beds,
         max(real_date) FILTER (field = 'beds_occupied')
           - min(real_date) FILTER (field = 'beds_occupied') + 1 AS days,
         max(val) FILTER (field = 'report_no') - min(val) FILTER (field = 'report_no') + 1 AS reports
  FROM indicator_facts
  WHERE field IN ('wait_minutes', 'visits', 'beds_occupied', 'report_no')
  GROUP BY ALL
)
SELECT facility, calendar_year, coalesce(waited, 0) / nullif(visits, 0) AS mean_wait,
       beds / days AS beds_per_day, coalesce(visits, 0) / reports AS visits_per_report,
       visits / 1000 AS visits_in_thousands
FROM sums

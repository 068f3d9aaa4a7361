WITH monthly AS (
  SELECT field, date_trunc('month', real_date)::DATE AS month_start, sum(val) AS val, count(*) AS facts
  FROM indicator_facts WHERE real_date BETWEEN '2020-01-01' AND '2021-12-31' GROUP BY ALL
)
SELECT field, sum(val) AS total, sum(val) / sum(facts) AS average,
       list(month_start ORDER BY month_start) AS months, list(val ORDER BY month_start) AS monthly_totals,
       max(month_start) AS last_month, arg_max(val, month_start) AS last_total
FROM monthly GROUP BY field

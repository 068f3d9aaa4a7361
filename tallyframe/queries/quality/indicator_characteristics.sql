WITH counts AS (
  SELECT field, facility AS place, real_date, count(*) AS facts
  FROM indicator_facts WHERE facility <> '' GROUP BY ALL
), periods AS (
  SELECT field, real_date, row_number() OVER w AS position, real_date - lag(real_date) OVER w AS gap
  FROM (SELECT DISTINCT field, real_date FROM indicator_facts
        WHERE real_date BETWEEN '2021-01-01' AND '2021-12-30')
  WINDOW w AS (PARTITION BY field ORDER BY real_date)
), grid AS (
  SELECT *, coalesce(facts, 0) AS n
  FROM (SELECT field, place, min(real_date) AS first_report FROM counts GROUP BY ALL)
  JOIN periods USING (field) LEFT JOIN counts USING (field, place, real_date)
), profile AS (
  SELECT field, place, count(*) >= 5 AS success, median(gap) AS period_days, first_report,
         max(real_date) FILTER (n > 0) AS last_report,
         1 - exp(-0.05 * (last_report - first_report) / period_days) AS age_score,
         exp(-0.5 * (DATE '2021-12-31' - last_report) / period_days) AS freshness,
         round(greatest(least(regr_slope(n, position) / avg(n), 0), -1), 12) AS trend,
         round(4 * greatest(0, 1 - stddev_pop(n) / avg(n)), 11) AS evenness
  FROM grid GROUP BY field, place, first_report HAVING sum(n) > 0
)
SELECT field, place AS facility, period_days,
       CASE WHEN period_days < 2 THEN 'daily' WHEN period_days >= 5 AND period_days < 10 THEN 'weekly'
            WHEN period_days >= 25 AND period_days < 40 THEN 'monthly'
            WHEN period_days > 75 AND period_days <= 120 THEN 'quarterly'
            WHEN period_days > 300 AND period_days < 450 THEN 'yearly' ELSE 'unknown' END AS period_name,
       first_report, last_report, age_score, freshness, trend
FROM profile WHERE success

WITH facts AS (
  FROM indicator_facts WHERE real_date BETWEEN '2020-01-01' AND '2021-12-31'
)
SELECT field, facility, expected, count(DISTINCT real_date) AS reported, expected - reported AS missed,
       100 * reported / expected AS percent_reported, max(real_date) AS last_report,
       (DATE '2021-12-31' - last_report)::INT AS silent_days
FROM facts JOIN (SELECT field, count(DISTINCT real_date) AS expected FROM facts GROUP BY ALL) USING (field)
WHERE facility <> ''
GROUP BY field, facility, expected

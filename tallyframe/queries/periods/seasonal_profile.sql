SELECT part || '_of_year' AS unit, strftime(date_trunc(part, real_date), '%m-%d') AS slot, field,
       sum(val) AS total, count(*) AS facts, avg(val) AS average
FROM indicator_facts, unnest(['day', 'week', 'month', 'quarter']) AS parts(part)
GROUP BY ALL

SELECT granularity,
       CASE granularity WHEN 'all' THEN NULL
            WHEN 'custom' THEN CASE
              WHEN real_date BETWEEN '2020-03-15' AND '2020-09-30' THEN DATE '2020-03-15'
              WHEN real_date BETWEEN '2020-10-01' AND '2021-07-19' THEN DATE '2020-10-01'
              WHEN real_date BETWEEN '2021-11-01' AND '2021-12-31' THEN DATE '2021-11-01' END
            ELSE date_trunc(granularity, real_date)::DATE END AS bucket_start,
       nullif(region, '') AS region, field, sum(val) AS total, count(*) AS facts
FROM indicator_facts, unnest(['day', 'week', 'month', 'quarter', 'year', 'all', 'custom']) AS g(granularity)
WHERE granularity <> 'custom' OR bucket_start IS NOT NULL
GROUP BY ALL

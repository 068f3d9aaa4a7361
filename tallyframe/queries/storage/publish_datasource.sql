SELECT real_date, source, field,
       nullif(COLUMNS('^(region|state|district|municipality|facility|age_group|sex)$'), ''),
       count(*) AS val_count, sum(val) AS val_sum, min(val) AS val_min, max(val) AS val_max,
       (SELECT if(max(loaded_at) >= TIMESTAMPTZ '2021-07-01 00:00:00+00', 2, 1) FROM indicator_facts)
         AS version_no
FROM indicator_facts
WHERE real_date BETWEEN '1979-01-01' AND '2022-12-31'
GROUP BY ALL

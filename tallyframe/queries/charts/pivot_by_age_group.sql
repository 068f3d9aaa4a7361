SELECT nullif(state, '') AS state, date_trunc('week', real_date)::DATE AS week_start,
       sum(val) FILTER (age_group = '0-9') AS age_0_9, sum(val) FILTER (age_group = '10-19') AS age_10_19,
       sum(val) FILTER (age_group = '20-29') AS age_20_29, sum(val) FILTER (age_group = '30-39') AS age_30_39,
       sum(val) FILTER (age_group = '40-49') AS age_40_49, sum(val) FILTER (age_group = '50-59') AS age_50_59,
       sum(val) FILTER (age_group = '60-69') AS age_60_69, sum(val) FILTER (age_group = '70-79') AS age_70_79,
       sum(val) FILTER (age_group = '80+') AS age_80_plus,
       sum(val) FILTER (coalesce(age_group, '') NOT IN (
         '0-9', '10-19', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80+')) AS age_other,
       sum(val) AS total
FROM indicator_facts WHERE field = 'cases'
GROUP BY ALL

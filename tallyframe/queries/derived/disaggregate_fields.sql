WITH slugs AS (
  SELECT nullif(state, '') AS state, real_date, field AS own, val,
         coalesce(nullif(trim(regexp_replace(strip_accents(lower(COLUMNS('^(sex|age_group)$'))),
                                             '[^a-z0-9]+', '_', 'g'), '_'), ''), 'none')
  FROM indicator_facts WHERE source = 'lab'
)
SELECT state, real_date, own || ending AS field, sum(val) AS val
FROM slugs,
     unnest(['', '_' || sex || '_' || age_group, '_sex_' || sex, '_age_group_' || age_group]) AS e(ending)
GROUP BY ALL

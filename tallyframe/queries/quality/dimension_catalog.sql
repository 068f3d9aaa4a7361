WITH paths AS (
  SELECT DISTINCT [nullif(region, ''), nullif(state, ''), nullif(district, ''), nullif(municipality, '')]
           AS path
  FROM indicator_facts
)
SELECT DISTINCT ['region', 'state', 'district', 'municipality'][level] AS dimension,
       path[level] AS dimension_value, path[:level - 1][1] AS parent_region,
       path[:level - 1][2] AS parent_state, path[:level - 1][3] AS parent_district,
       path[level] || if(level = 1, '', ' (' || array_to_string(list_reverse(path[:level]), ', ') || ')')
         AS label
FROM paths, range(1, 5) AS levels(level) WHERE path[level] IS NOT NULL
UNION
SELECT dimension, value, NULL, NULL, NULL, value
FROM (UNPIVOT (SELECT facility, age_group, sex, source FROM indicator_facts) ON * INTO NAME dimension VALUE value
      UNION ALL SELECT 'risk_factors', unnest(risk_factors) FROM indicator_facts)
WHERE value <> ''

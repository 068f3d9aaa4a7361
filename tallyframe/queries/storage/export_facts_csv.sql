SELECT nullif(field, '') AS field, val, real_date,
       nullif(COLUMNS('^(region|state|district|municipality|facility|age_group|sex)$'), ''),
       nullif(risk_blob, '') AS risk_blob
FROM indicator_facts

SELECT nullif(state, '') AS state, nullif(district, '') AS district,
       date_trunc('month', real_date)::DATE AS month_start,
       if(bool_or(field = 'tests'), count(DISTINCT patient_id) FILTER (field = 'tests'), NULL)
         AS tested_patients,
       if(bool_or(field = 'cases'), count(DISTINCT patient_id) FILTER (field = 'cases'), NULL)
         AS case_patients,
       count(DISTINCT nullif(facility, '')) AS facilities,
       count(DISTINCT coalesce(facility, '')) AS facilities_with_missing
FROM indicator_facts WHERE field IN ('tests', 'cases')
GROUP BY ALL

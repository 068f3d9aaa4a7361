WITH facts AS (
  SELECT nullif(state, '') AS state, nullif(facility, '') AS facility,
         date_trunc('month', real_date)::DATE AS month_start, field, val,
         [nullif(part, '') FOR part IN
          [real_date::VARCHAR, source, region, district, municipality, age_group, sex]] AS stored_row
  FROM indicator_facts
  WHERE field IN ('visits', 'births', 'doses_first', 'fever_cases', 'admissions', 'tests')
)
SELECT COLUMNS('^(.*?)(_sum)?$') AS '\1' FROM (
  PIVOT facts ON field IN ('visits', 'births', 'doses_first', 'fever_cases', 'admissions', 'tests')
  USING sum(val) AS sum, count(DISTINCT stored_row) AS rows
)

WITH bars AS (
  SELECT bar.*, field, val, list_filter(coalesce(risk_factors, []), lambda f: f <> '') AS factors
  FROM indicator_facts, LATERAL (VALUES
    (nullif(facility, ''), nullif(sex, ''), NULL), (nullif(facility, ''), 'TOTAL', 'sex'),
    ('TOTAL', NULL, 'facility')
  ) AS bar(bar_facility, bar_sex, total_of)
  WHERE field IN ('cases', 'vaccinated')
)
SELECT bar_facility AS facility, bar_sex AS sex, total_of,
       sum(val) FILTER (field = 'cases') AS cases, sum(val) FILTER (field = 'vaccinated') AS vaccinated,
       len(list_distinct(flatten(list(factors) FILTER (field = 'cases')))) AS case_factors,
       len(list_distinct(flatten(list(factors) FILTER (field = 'vaccinated')))) AS vaccinated_factors
FROM bars GROUP BY ALL

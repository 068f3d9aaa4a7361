WITH RECURSIVE derived AS (
  SELECT indicator_id, if(kind = 'FORMULA',
           [name FOR name IN regexp_extract_all(formula, '\w+') IF NOT regexp_matches(name, '^\d')],
           [c.field FOR c IN children IF c.field IS NOT NULL]) AS inputs
  FROM indicator_catalog WHERE kind IN ('FORMULA', 'COMPOSITE')
), edges AS (
  SELECT indicator_id, unnest(inputs) AS target FROM derived
), ways AS (
  -- A way with more steps than there are derived indicators has passed through a cycle.
  SELECT indicator_id, target, 1 AS steps FROM edges
  UNION
  SELECT w.indicator_id, e.target, steps + 1 FROM ways w JOIN edges e ON w.target = e.indicator_id
  WHERE steps <= (SELECT count(*) FROM derived)
), covered AS (
  SELECT DISTINCT field, unnest([
           if(age_group <> '', 'age_group', NULL), if(district <> '', 'district', NULL),
           if(facility <> '', 'facility', NULL), if(municipality <> '', 'municipality', NULL),
           if(patient_id IS NOT NULL, 'patient_id', NULL), if(region <> '', 'region', NULL),
           if(list_max(risk_factors) <> '', 'risk_factors', NULL), if(sex <> '', 'sex', NULL),
           if(state <> '', 'state', NULL)]) AS dimension
  FROM indicator_facts
)
SELECT field AS indicator_id, false AS derived, list_sort(list_distinct(list(dimension))) AS dimensions
FROM covered GROUP BY ALL
UNION ALL
SELECT indicator_id, true, list_sort(list_distinct(list(dimension)))
FROM derived LEFT JOIN ways USING (indicator_id) LEFT JOIN covered ON field = target
GROUP BY ALL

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
)
SELECT indicator_id, coalesce(list(DISTINCT target ORDER BY target) FILTER (is_raw), []) AS raw_fields,
       coalesce(max(steps), 0) > count(*) OVER () AS cyclic,
       if(cyclic, NULL, 1 + coalesce(max(steps) FILTER (NOT is_raw), 0)) AS depth
FROM derived
LEFT JOIN (SELECT *, target NOT IN (SELECT indicator_id FROM derived) AS is_raw FROM ways)
  USING (indicator_id)
GROUP BY indicator_id

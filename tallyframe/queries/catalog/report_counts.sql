WITH touched AS (
  SELECT indicator_id, kind, weight_field, unnest(list_distinct(
           CASE kind WHEN 'COMPOSITE' THEN [c.field FOR c IN children]
                WHEN 'WEIGHTED_AVG' THEN [indicator_id, weight_field] ELSE [indicator_id] END)) AS field
  FROM indicator_catalog WHERE kind IS DISTINCT FROM 'FORMULA'
)
SELECT indicator_id, nullif(f.state, '') AS state, real_date, count(*) AS reports
FROM indicator_facts f JOIN touched USING (field)
GROUP BY indicator_id, nullif(f.state, ''), ROLLUP (real_date)

WITH touched AS (
  SELECT indicator_id, kind, weight_field, unnest(list_distinct(
           CASE kind WHEN 'COMPOSITE' THEN [c.field FOR c IN children]
                WHEN 'WEIGHTED_AVG' THEN [indicator_id, weight_field] ELSE [indicator_id] END)) AS field
  FROM indicator_catalog WHERE kind IS DISTINCT FROM 'FORMULA'
), facts AS (
  SELECT touched.*, nullif(f.state, '') AS state, date_trunc('quarter', real_date)::DATE AS quarter_start,
         real_date, val,
         max(real_date) OVER (PARTITION BY indicator_id, nullif(f.state, ''), quarter_start) AS latest
  FROM indicator_facts f JOIN touched USING (field)
)
SELECT indicator_id, state, quarter_start,
       CASE kind WHEN 'AVERAGE' THEN avg(val) WHEN 'MAX' THEN max(val)
            WHEN 'STOCK' THEN sum(val) FILTER (real_date = latest)
            WHEN 'TIME_AVERAGE' THEN sum(val) / (max(real_date) - min(real_date) + 1)
            WHEN 'WEIGHTED_AVG' THEN coalesce(sum(val) FILTER (field = indicator_id), 0)
                                     / nullif(sum(val) FILTER (field = weight_field), 0)
            ELSE sum(val) END AS val
FROM facts
GROUP BY indicator_id, kind, state, quarter_start

WITH cells AS (
  SELECT nullif(upper(trim(state, ' ')), '') AS state,
         try_cast(regexp_extract(trim(report_date, ' '), '^\d{4}-\d\d-\d\d$') AS DATE) AS real_date,
         trim(regexp_replace(strip_accents(lower(concat_ws(' - ', field, age_group))),
                             '[^a-z0-9]+', '_', 'g'), '_') AS slug,
         try_cast(regexp_extract(trim(replace(replace(val, ',', ''), '%', ''), ' '),
                                 '^-?\d+(\.\d+)?$') AS DOUBLE) AS val
  FROM feed_rows
), kept AS (
  SELECT * FROM cells WHERE real_date IS NOT NULL AND slug <> '' AND val <> 0
)
SELECT state, real_date, 'manual_' || slug AS field, 'manual' AS source, sum(val) AS val
FROM kept GROUP BY ALL
UNION ALL
SELECT DISTINCT state, real_date, 'reported', 'manual', 1 FROM kept

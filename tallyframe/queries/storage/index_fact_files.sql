WITH rows AS (
  SELECT j, try_cast(regexp_extract(j ->> 'Real_Date', '^\d{4}-\d\d-\d\d$') AS DATE) AS real_date,
         CASE WHEN json_type(j -> 'field') = 'VARCHAR' AND (j ->> 'field') <> '' THEN [j ->> 'field']
              WHEN json_array_length(j -> 'field') > 0 THEN list_distinct(j ->> '$.field[*]')
         END AS names
  FROM (SELECT try_cast(line AS JSON) AS j FROM file_lines WHERE folder = 'fact_rows')
), cells AS (
  SELECT j, real_date, unnest(names) AS field, j -> 'val' AS cell FROM rows
  UNION ALL
  SELECT j, real_date, field, (j -> 'data') -> field
  FROM (SELECT *, unnest(json_keys(j -> 'data')) AS field FROM rows WHERE names IS NULL)
)
SELECT real_date, nullif(j ->> 'source', '') AS source, field,
       nullif(j ->> 'region', '') AS region, nullif(j ->> 'state', '') AS state,
       nullif(j ->> 'district', '') AS district, nullif(j ->> 'municipality', '') AS municipality,
       nullif(j ->> 'sex', '') AS sex,
       count(*) AS val_count, sum(val) AS val_sum, min(val) AS val_min, max(val) AS val_max
FROM (SELECT *, try_cast(cell AS DOUBLE) AS val FROM cells
      WHERE json_type(cell) IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
WHERE real_date BETWEEN '1979-01-01' AND '2022-12-31'
GROUP BY ALL

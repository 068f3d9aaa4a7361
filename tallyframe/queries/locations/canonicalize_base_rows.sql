WITH base_rows AS (
  SELECT file_path, line_no, j -> 'data' AS data, nullif(j ->> 'source', '') AS source,
         [nullif(j ->> '$.key.region', ''), nullif(j ->> '$.key.state', ''),
          nullif(j ->> '$.key.district', ''), nullif(j ->> '$.key.municipality', '')] AS path,
         nullif(j ->> '$.key.sex', '') AS sex,
         try_cast(regexp_extract(j ->> 'Real_Date', '^\d{4}-\d\d-\d\d$') AS DATE) AS real_date
  FROM (SELECT *, try_cast(line AS JSON) AS j FROM file_lines WHERE folder = 'base_rows')
), points AS (
  SELECT * EXCLUDE (entry), entry.key AS field, entry.value AS val
  FROM (SELECT *, unnest(map_entries(data::MAP(VARCHAR, DOUBLE))) AS entry FROM base_rows)
  WHERE real_date IS NOT NULL AND entry.value IS NOT NULL
), mapping AS (
  SELECT [nullif(clean_region, ''), nullif(clean_state, ''),
          nullif(clean_district, ''), nullif(clean_municipality, '')] AS clean,
         [nullif(canonical_region, ''), nullif(canonical_state, ''),
          nullif(canonical_district, ''), nullif(canonical_municipality, '')] AS canonical
  FROM location_mapping
  QUALIFY row_number() OVER (PARTITION BY clean ORDER BY entry_no DESC) = 1
), places AS (
  SELECT [nullif(region, ''), nullif(state, ''),
          nullif(district, ''), nullif(municipality, '')] AS path,
         list_max([i FOR i IN [1, 2, 3, 4] IF path[i] IS NOT NULL]) AS level, entry_no, lat, lon
  FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY entry_no) = 1
)
SELECT file_path, line_no, field, real_date, source,
       canonical[1] AS region, canonical[2] AS state, canonical[3] AS district,
       canonical[4] AS municipality, sex, lat, lon, val
FROM points
JOIN mapping ON points.path IS NOT DISTINCT FROM clean
LEFT JOIN places ON places.path IS NOT DISTINCT FROM canonical

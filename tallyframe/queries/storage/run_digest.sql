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
)
SELECT coalesce(points.source, 'ALL_SOURCES') AS source, grouping(points.source) = 1 AS is_total,
       count(*) AS data_points, count(DISTINCT field) AS field_count,
       min(real_date) AS start_date, max(real_date) AS end_date,
       count(DISTINCT canonical) AS mapped_locations,
       count(DISTINCT path) FILTER (canonical IS NULL) AS unmatched_locations,
       count(*) / max(count(*)) OVER () AS share
FROM points LEFT JOIN mapping ON path IS NOT DISTINCT FROM clean
WHERE points.source IS NOT NULL
GROUP BY ROLLUP (points.source)

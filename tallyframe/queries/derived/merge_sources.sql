WITH facts AS (
  SELECT [nullif(region, ''), nullif(state, ''), nullif(district, ''), nullif(municipality, '')] AS path,
         real_date, field, source, val
  FROM indicator_facts
), dated AS (
  FROM facts WHERE source IN ('routine', 'surveillance', 'hospital')
), copied AS (
  SELECT d.path, d.real_date, field, source, val
  FROM (SELECT DISTINCT path, real_date FROM dated) d JOIN facts c ON d.path IS NOT DISTINCT FROM c.path
  WHERE source = 'census' AND c.real_date = '2021-01-01'
)
SELECT path[1] AS region, path[2] AS state, path[3] AS district, path[4] AS municipality, real_date, field,
       sum(val) AS val, count(DISTINCT source) AS source_count
FROM (FROM dated UNION ALL FROM copied)
GROUP BY ALL

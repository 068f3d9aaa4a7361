WITH places AS (
  SELECT [nullif(region, ''), nullif(state, ''),
          nullif(district, ''), nullif(municipality, '')] AS path,
         list_max([i FOR i IN [1, 2, 3, 4] IF path[i] IS NOT NULL]) AS level, entry_no, lat, lon
  FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY entry_no) = 1
), sums AS (
  SELECT nullif(COLUMNS('^(region|state|district|municipality)$'), ''),
         sum(val) FILTER (field = 'cases') AS cases, sum(val) FILTER (field = 'tests') AS tests
  FROM indicator_facts f WHERE field IN ('cases', 'tests') AND f.municipality <> '' GROUP BY ALL
)
SELECT region, state, district, municipality,
       municipality || if(count(*) OVER (PARTITION BY municipality) = 1, '', format(' ({}, {}, {})',
         coalesce(region, 'null'), coalesce(state, 'null'), coalesce(district, 'null'))) AS label,
       coalesce(own.lat, 0) AS lat, coalesce(own.lon, 0) AS lon,
       coalesce(above.lat, 0) AS state_lat, coalesce(above.lon, 0) AS state_lon, cases, tests
FROM sums
LEFT JOIN places own ON own.path IS NOT DISTINCT FROM [region, state, district, municipality]
LEFT JOIN places above ON above.path IS NOT DISTINCT FROM [region, state, NULL, NULL]

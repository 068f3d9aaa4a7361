WITH RECURSIVE places AS (
  SELECT [nullif(region, ''), nullif(state, ''),
          nullif(district, ''), nullif(municipality, '')] AS path,
         list_max([i FOR i IN [1, 2, 3, 4] IF path[i] IS NOT NULL]) AS level, entry_no, lat, lon
  FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY entry_no) = 1
), numbered AS (
  SELECT *, [if(i < level, path[i], NULL) FOR i IN [1, 2, 3, 4]] AS parent,
         row_number() OVER (ORDER BY level, path[1] NULLS FIRST, path[2] NULLS FIRST,
                            path[3] NULLS FIRST, path[4] NULLS FIRST) AS id
  FROM places WHERE level IS NOT NULL
), ancestors AS (
  SELECT path, parent, level, id, lat, lon FROM numbered
  UNION ALL
  SELECT a.path, n.parent, n.level, n.id, n.lat, n.lon
  FROM ancestors a JOIN numbered n ON a.parent IS NOT DISTINCT FROM n.path
), named AS (
  SELECT path[1] AS region, path[2] AS state, path[3] AS district, path[4] AS municipality,
         ['region', 'state', 'district', 'municipality'][level] AS level_name, id, lat, lon
  FROM ancestors
)
PIVOT named ON level_name IN ('region', 'state', 'district', 'municipality')
USING max(id) AS id, max(lat) AS lat, max(lon) AS lon

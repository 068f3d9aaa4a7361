WITH places AS (
  SELECT [nullif(region, ''), nullif(state, ''),
          nullif(district, ''), nullif(municipality, '')] AS path,
         list_max([i FOR i IN [1, 2, 3, 4] IF path[i] IS NOT NULL]) AS level, entry_no, lat, lon
  FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY entry_no) = 1
), named AS (
  SELECT *, [if(i < level, path[i], NULL) FOR i IN [1, 2, 3, 4]] AS parent
  FROM places WHERE level IS NOT NULL
)
SELECT n.entry_no AS node_id, n.path[n.level] AS name, n.level - 1 AS type_id,
       coalesce(p.entry_no, n.entry_no) AS parent_id, coalesce(n.lat, 0) AS lat, coalesce(n.lon, 0) AS lng
FROM named n LEFT JOIN named p ON n.parent IS NOT DISTINCT FROM p.path

WITH RECURSIVE nodes AS (
  SELECT (j ->> 'id')::BIGINT AS id, trim(j ->> 'name', ' ') AS name,
         (j ->> 'type_id')::BIGINT AS type_id, (j ->> 'parent_id')::BIGINT AS parent_id
  FROM (SELECT *, try_cast(line AS JSON) AS j FROM file_lines WHERE folder = 'site_nodes')
  WHERE id IS NOT NULL AND type_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path DESC, line_no DESC) = 1
), chains AS (
  SELECT id AS node_id, nullif(parent_id, id) AS next_id, [type_id] AS types, [name] AS names,
         true AS valid
  FROM nodes
  UNION ALL
  SELECT node_id, nullif(parent_id, id), list_append(types, type_id), list_append(names, name),
         NOT list_contains(types, type_id)
  FROM chains JOIN nodes ON next_id = id WHERE valid
), longest AS (
  SELECT node_id, valid, if(valid, types, NULL) AS kept, names FROM chains
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY len(types) DESC) = 1
)
SELECT node_id, valid, len(kept)::INT AS depth,
       names[list_position(kept, 1)] AS nation, names[list_position(kept, 2)] AS region,
       names[list_position(kept, 3)] AS state, names[list_position(kept, 4)] AS district,
       names[list_position(kept, 5)] AS municipality, names[list_position(kept, 6)] AS facility
FROM longest

WITH nodes AS (
  SELECT [nullif(region, ''), nullif(state, ''), nullif(district, ''), nullif(municipality, '')][:depth] AS path,
         sum(val) FILTER (field = 'cases') AS cases, sum(val) FILTER (field = 'deaths') AS deaths,
         count(DISTINCT patient_id) AS patients
  FROM indicator_facts, range(5) AS depths(depth) WHERE field IN ('cases', 'deaths') GROUP BY ALL
)
SELECT len(path)::INT AS depth, path[1] AS region, path[2] AS state, path[3] AS district,
       path[4] AS municipality, if(len(path) = 0, 'Overall', path[-1]) AS name, cases, deaths,
       coalesce(deaths, 0) / nullif(cases, 0) AS fatality, patients,
       (SELECT count(*) FROM nodes c WHERE len(c.path) > 0 AND c.path[:-2] IS NOT DISTINCT FROM n.path)
         AS children
FROM nodes n

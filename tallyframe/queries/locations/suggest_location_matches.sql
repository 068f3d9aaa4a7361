WITH mapping AS (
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
), paths AS (
  SELECT DISTINCT
         nullif(trim(regexp_replace(COLUMNS('^(region|state|district|municipality)$'),
                                    '[^\pL\pM\pN\pP\pS ]', '', 'g'), ' '), '')
  FROM feed_rows
), unknown AS (
  SELECT * FROM paths
  ANTI JOIN mapping ON [region, state, district, municipality] IS NOT DISTINCT FROM clean
  ANTI JOIN places ON [region, state, district, municipality] IS NOT DISTINCT FROM path
  WHERE municipality IS NOT NULL
), pairs AS (
  SELECT unknown.*, entry_no AS candidate_entry_no, path[4] AS candidate_name,
         path[:3] IS NOT DISTINCT FROM [region, state, district] AS among_siblings,
         lower(municipality) AS a, lower(path[4]) AS b,
         regexp_replace(a || b, '[\x00-\x7F]', '', 'g') AS wide
  FROM unknown, places WHERE level = 4
  QUALIFY among_siblings = bool_or(among_siblings) OVER (PARTITION BY region, state, district, municipality)
), scored AS (
  -- levenshtein counts bytes here, so capitals stand in for the letters outside ASCII.
  SELECT *, 1 - levenshtein(translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                            translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
                / greatest(length(a), length(b)) AS score
  FROM pairs
)
SELECT region, state, district, municipality,
       row_number() OVER (PARTITION BY region, state, district, municipality
                          ORDER BY score DESC, candidate_entry_no)::INT AS rank_no,
       candidate_entry_no, candidate_name, score, among_siblings
FROM scored
QUALIFY rank_no <= 5

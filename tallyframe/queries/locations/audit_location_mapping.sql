WITH entries AS (
  SELECT entry_no, nullif(COLUMNS('^clean_(.*)'), '') AS '\1',
         [nullif(canonical_region, ''), nullif(canonical_state, ''),
          nullif(canonical_district, ''), nullif(canonical_municipality, '')] AS target,
         CASE WHEN clean_municipality <> '' THEN 4 WHEN clean_district <> '' THEN 3
              WHEN clean_state <> '' THEN 2 WHEN clean_region <> '' THEN 1 END AS level
  FROM location_mapping
)
SELECT region, state, district, municipality, count(*) AS entries, count(DISTINCT target) AS targets,
       targets > 1 AS conflict, max(entry_no) AS match_entry_no,
       ['region', 'state', 'district', 'municipality'][level] AS match_level,
       arg_max(target[level] IS NOT NULL, entry_no) AS success
FROM entries
GROUP BY region, state, district, municipality, level

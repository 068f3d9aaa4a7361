WITH facts AS (
  SELECT nullif(COLUMNS(['region', 'state', 'district', 'municipality', 'facility']), '') AS "\0",
         field, age_group, val
  FROM indicator_facts
), entries AS (
  SELECT 'W' AS list, nullif(region, '') AS region, nullif(state, '') AS state,
         nullif(district, '') AS district, nullif(municipality, '') AS municipality, NULL AS facility
  FROM gazetteer WHERE lat < -12
  UNION
  SELECT if(field = 'deaths', 'H', 'W'), region, state, district, municipality, facility FROM facts
  WHERE facility IS NOT NULL AND (field = 'stockout_days' AND val >= 4 OR field = 'deaths' AND val > 0)
), places AS (
  SELECT DISTINCT region, state, district, municipality, facility FROM facts
), marks AS (
  SELECT [p.region, p.state, p.district, p.municipality, p.facility] AS place,
         bool_or(list = 'W') AS on_w, bool_or(list = 'H') AS on_h
  FROM places p, entries e
  WHERE coalesce(e.region, e.state, e.district, e.municipality, e.facility) IS NOT NULL
    AND (e.region IS NULL OR e.region = p.region) AND (e.state IS NULL OR e.state = p.state)
    AND (e.district IS NULL OR e.district = p.district)
    AND (e.municipality IS NULL OR e.municipality = p.municipality)
    AND (e.facility IS NULL OR e.facility = p.facility)
  GROUP BY ALL
)
SELECT region, state, field, sum(val) FILTER (on_w) AS watched,
       sum(val) FILTER (on_w IS NOT TRUE) AS unwatched,
       sum(val) FILTER (on_h IS NOT TRUE AND (on_w OR age_group = '80+')) AS priority
FROM facts LEFT JOIN marks ON place IS NOT DISTINCT FROM [region, state, district, municipality, facility]
GROUP BY ALL

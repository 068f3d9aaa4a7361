WITH shown AS (
  SELECT nullif(f.municipality, '') AS municipality, nullif(f.facility, '') AS facility, false AS is_total,
         sum(val) FILTER (field = 'doses_first') AS doses_first,
         sum(val) FILTER (field = 'doses_second') AS doses_second
  FROM indicator_facts f
  WHERE field IN ('doses_first', 'doses_second')
    AND regexp_matches(strip_accents(lower(concat_ws('|', f.municipality, f.facility))), 'sao|clinica')
  GROUP BY ALL
)
SELECT *, coalesce(doses_first, 0) - coalesce(doses_second, 0) AS gap, gap / nullif(doses_first, 0) AS dropout
FROM (FROM shown
      UNION ALL
      SELECT NULL, NULL, true, coalesce(sum(doses_first), 0), coalesce(sum(doses_second), 0)
      FROM shown HAVING count(*) > 1)

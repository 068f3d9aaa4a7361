WITH facts AS (
  SELECT nullif(state, '') AS state, field, val,
         list_distinct([f FOR f IN risk_factors IF f <> '']) AS factors
  FROM indicator_facts WHERE field IN ('cases', 'deaths')
)
SELECT state, risk_factor, is_total,
       sum(val) FILTER (field = 'cases') AS cases, sum(val) FILTER (field = 'deaths') AS deaths,
       sum(val) FILTER (field = 'cases' AND list_has_any(factors, ['diabetes', 'obesity'])) AS metabolic_cases
FROM (SELECT *, unnest(if(len(factors) > 0, factors, [NULL])) AS risk_factor, false AS is_total FROM facts
      UNION ALL SELECT *, NULL, true FROM facts)
GROUP BY ALL

WITH blobs AS (
  SELECT patient_id, try_cast(try_cast(min(risk_blob) AS JSON) AS MAP(VARCHAR, DOUBLE)) AS numbers
  FROM indicator_facts
  WHERE field = 'risk_score' AND patient_id IS NOT NULL AND risk_blob <> ''
  GROUP BY patient_id HAVING count(DISTINCT risk_blob) = 1
)
SELECT patient_id, factor, abs(numbers[factor]) AS term,
       ['Negative', 'None', 'Positive'][sign(numbers[factor]) + 2] AS term_type,
       numbers[factor || '__VALUE'] AS factor_value,
       round_even(numbers[factor || '__MEAN'], 3) AS factor_mean
FROM (SELECT *, unnest(map_keys(numbers)) AS factor FROM blobs)
WHERE NOT regexp_matches(factor, '__(MEAN|VALUE)$')

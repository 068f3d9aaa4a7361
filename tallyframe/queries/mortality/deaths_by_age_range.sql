WITH ages AS (
  SELECT nullif(sexo, '') AS sex_code, idade[2:]::INT + if(idade[1] = '5', 100, 0) AS amount,
         round_even(amount * [1, 60, 3600, 2629746, 31556952, 31556952::BIGINT][idade[1]::INT + 1] / 3600, 0)
           AS hours
  FROM death_records WHERE regexp_full_match(idade, '[0-5]\d\d')
)
SELECT age_range, sex_code, count(*) AS deaths, avg(hours) AS mean_hours
FROM ages JOIN (VALUES
  ('newborn', 0, 672), ('infant', 0, 8766), ('under_five', 0, 43829),
  ('working_age', 131487, 569778), ('older', 525949, 1753164)
) AS ranges(age_range, low, high) ON hours >= low AND hours < high
GROUP BY ALL

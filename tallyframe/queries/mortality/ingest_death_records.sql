WITH dated AS (
  SELECT *, list_filter(
           [try_strptime(regexp_extract(written, '^\d{8}$'), '%d%m%Y')::DATE FOR written IN [
              dtobito, '01' || right(dtobito, 6), '0101' || right(dtobito, 4),
              dataobito[5:] || dataobito[3:4] || '19' || dataobito[:2],
              '01' || dataobito[3:4] || '19' || dataobito[:2], '010119' || dataobito[:2]]],
           lambda day: year(day) BETWEEN 1900 AND 2099)[1] AS real_date
  FROM death_records
)
SELECT axis, municipality_code, real_date,
       CASE WHEN regexp_full_match(idade, '[0-3]\d\d|40\d') THEN '0-9'
            WHEN regexp_full_match(idade, '4[1-7]\d') THEN idade[2] || '0-' || idade[2] || '9'
            WHEN regexp_full_match(idade, '[45]\d\d') THEN '80+'
            ELSE 'unknown' END AS age_group,
       CASE sexo WHEN '1' THEN 'male' WHEN '2' THEN 'female' WHEN '0' THEN 'ignored'
            ELSE nullif(sexo, '') END AS sex,
       count(*) AS deaths, count(*) FILTER (lococor = '1') AS hospital_deaths,
       (sum(try_cast(idademae AS INT))
          FILTER (regexp_full_match(idademae, '\d\d') AND idademae NOT IN ('00', '99')))::BIGINT
         AS mother_age_sum
FROM dated, LATERAL (VALUES
  ('residence', coalesce(nullif(codmunres, ''), nullif(munires, ''))),
  ('occurrence', coalesce(nullif(codmunocor, ''), nullif(muniocor, '')))
) AS place(axis, municipality_code)
WHERE real_date IS NOT NULL
GROUP BY ALL

WITH starts AS (
  SELECT unit, et_year::INT AS et_year, et_month::INT AS et_month,
         DATE '2019-09-12' + ((et_year - 2012) * 365 + et_year // 4 - 503 + (et_month - 1) * 30)::INT
           AS bucket_start
  FROM range(1800, 2200) AS years(et_year), (VALUES
    ('month', range(1, 14)), ('quarter', [1, 4, 7, 10]), ('year', [1]),
    ('fiscal_month', range(2, 14)), ('fiscal_quarter', [11, 2, 5, 8]), ('fiscal_year', [11])
  ) AS units(unit, months), unnest(months) AS m(et_month)
)
SELECT f.unit, bucket_start, field, et_year, et_month,
       if(f.unit LIKE 'fiscal%', et_year + (et_month >= 11)::INT, NULL) AS fiscal_year, sum(val) AS total
FROM (FROM indicator_facts, (SELECT DISTINCT unit FROM starts)) f
ASOF JOIN starts s ON f.unit = s.unit AND real_date >= bucket_start
GROUP BY ALL

WITH placed AS (
  SELECT *, year(real_date) - (month(real_date) < start_month)::INT AS fiscal_year,
         (month(real_date) - start_month + 12) % 12 // months AS part
  FROM indicator_facts, unnest([7, 2]) AS starts(start_month),
       (VALUES ('quarter', 3, ' Q'), ('half', 6, ' H'), ('year', 12, NULL)) AS units(unit, months, letter)
)
SELECT start_month, unit,
       (make_date(fiscal_year, start_month, 1) + to_months((part * months)::INT))::DATE AS bucket_start,
       nullif(region, '') AS region, field, concat('FY', fiscal_year, letter || part + 1) AS label,
       sum(val) AS total
FROM placed GROUP BY ALL

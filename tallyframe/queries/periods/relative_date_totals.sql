WITH ranges(range_name, from_date, to_date) AS (
  SELECT 'all_time', min(real_date), max(real_date) FROM indicator_facts
  UNION ALL
  SELECT name, first_day::DATE, last_day::DATE FROM (VALUES
    ('this_month', '2021-11-01', '2021-11-30'), ('last_30_days', '2021-10-18', '2021-11-16'),
    ('last_2_quarters', '2021-04-01', '2021-09-30'), ('last_2_quarters_and_current', '2021-04-01', '2021-12-31'),
    ('this_fiscal_year', '2021-07-01', '2022-06-30'), ('last_fiscal_half', '2021-01-01', '2021-06-30'),
    ('year_to_date', '2021-01-01', '2021-11-17'), ('previous_year_to_date', '2020-01-01', '2020-11-17'),
    ('since_2021_03_01', '2021-03-01', '2021-11-17')) AS fixed(name, first_day, last_day)
)
SELECT range_name, field, from_date, to_date, sum(val) AS total, count(*) AS facts
FROM indicator_facts JOIN ranges ON real_date BETWEEN from_date AND to_date
GROUP BY ALL

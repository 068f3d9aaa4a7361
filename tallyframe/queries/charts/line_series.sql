WITH sums AS (
  SELECT [nullif(region, ''), nullif(state, ''), nullif(district, ''), municipality] AS path,
         date_trunc('month', real_date)::DATE AS month_start,
         sum(val) FILTER (field = 'tests') AS tests, sum(val) FILTER (field = 'positives') AS positives,
         coalesce(positives, 0) / nullif(tests, 0) AS positivity
  FROM indicator_facts
  WHERE field IN ('tests', 'positives') AND municipality <> ''
    AND real_date BETWEEN '2020-01-01' AND '2021-12-31'
  GROUP BY path, ROLLUP (month_start)
), months AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM sums
), kept AS (
  SELECT path, tests AS total_tests, positivity AS total_positivity,
         row_number() OVER (ORDER BY greatest(tests, positives, positivity) DESC, path[1] NULLS FIRST,
                            path[2] NULLS FIRST, path[3] NULLS FIRST, path[4])::INT AS series_no
  FROM sums WHERE month_start IS NULL QUALIFY series_no <= 20
)
SELECT series_no, months.month_start, kept.path[1] AS region, kept.path[2] AS state,
       kept.path[3] AS district, kept.path[4] AS municipality,
       tests, positives, positivity, total_tests, total_positivity
FROM kept CROSS JOIN months
LEFT JOIN sums ON sums.path IS NOT DISTINCT FROM kept.path AND sums.month_start = months.month_start

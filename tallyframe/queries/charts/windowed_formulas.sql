WITH facts AS (
  SELECT nullif(state, '') AS state, nullif(facility, '') AS facility, field, val,
         date_trunc('month', real_date)::DATE AS month_start
  FROM indicator_facts
  WHERE field IN ('tests', 'positives') AND real_date BETWEEN '2020-01-01' AND '2021-12-31'
), sums AS (
  SELECT (2 - grouping(state) - grouping(facility))::INT AS depth, state, facility, month_start,
         sum(val) FILTER (field = 'tests') AS tests, sum(val) FILTER (field = 'positives') AS positives
  FROM facts GROUP BY month_start, ROLLUP (state, facility)
), months AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM sums
), grid AS (
  SELECT n.*, months.month_start, tests, positives, coalesce(tests, 0) - coalesce(positives, 0) AS negatives
  FROM (SELECT DISTINCT depth, state, facility FROM sums) n CROSS JOIN months
  LEFT JOIN sums s ON s.depth = n.depth AND s.state IS NOT DISTINCT FROM n.state
    AND s.facility IS NOT DISTINCT FROM n.facility AND s.month_start = months.month_start
), moving AS (
  SELECT depth, state, facility, month_start, tests, positives,
         if(count(tests + positives) OVER recent = 3,
            sum(positives) OVER recent / nullif(sum(tests) OVER recent, 0), NULL) AS rolling_positivity,
         negatives,
         sum(negatives) OVER level / nullif(sum(negatives) OVER (PARTITION BY depth), 0) AS cumulative_share,
         avg(negatives) OVER (level ROWS 2 PRECEDING) AS moving_avg
  FROM grid
  WINDOW recent AS (PARTITION BY depth, state, facility ORDER BY month_start ROWS 2 PRECEDING),
         level AS (PARTITION BY depth ORDER BY state, facility, month_start)
)
SELECT *, moving_avg - lag(moving_avg, 1, 0) OVER (PARTITION BY depth ORDER BY state, facility, month_start) AS change
FROM moving

WITH rules AS (
  SELECT user_id, if(len(filters) > 1, policy_id, NULL) AS unit, unnest(filters, max_depth := 2)
  FROM access_policies
), facts AS (
  SELECT coalesce(state, '') AS state, source, field, real_date, val,
         [nullif(region, ''), nullif(state, ''), nullif(district, ''), nullif(municipality, '')] AS path
  FROM indicator_facts
  WHERE field IN ('tests', 'positives', 'beds_occupied', 'stock_on_hand') AND year(real_date) = 2021
), verdicts AS (
  SELECT user_id, unit, state, source, dimension, if(dimension = 'state', state, source) AS value,
         coalesce(bool_or(all_values), false) AS unlimited,
         list_distinct(flatten(list(include_values))) AS included,
         list_distinct(flatten(list(exclude_values))) AS excluded
  FROM rules, (SELECT DISTINCT state, source FROM facts)
  WHERE dimension IN ('state', 'source')
  GROUP BY ALL
), grants AS (
  SELECT DISTINCT user_id, state, source FROM verdicts
  WHERE unlimited OR (if(len(included) > 0, list_contains(included, value), len(excluded) > 0)
                      AND NOT list_contains(excluded, value))
  GROUP BY user_id, unit, state, source HAVING count(*) = 2
), visible AS (
  SELECT user_id, is_total, if(is_total, NULL, path) AS place, field, real_date, val,
         max(real_date) OVER (PARTITION BY user_id, is_total, place, field) AS latest
  FROM facts JOIN grants USING (state, source), (VALUES (false), (true)) AS levels(is_total)
), totals AS (
  SELECT user_id, is_total, place[1] AS region, place[2] AS state, place[3] AS district, place[4] AS municipality,
         sum(val) FILTER (field = 'tests') AS tests, sum(val) FILTER (field = 'positives') AS positives,
         coalesce(positives, 0) / nullif(tests, 0) AS positivity,
         avg(val) FILTER (field = 'beds_occupied') AS beds,
         sum(val) FILTER (field = 'stock_on_hand' AND real_date = latest) AS stock
  FROM visible GROUP BY user_id, is_total, place
)
SELECT user_id, is_total, region, state, district, municipality,
       row_number() OVER (
         PARTITION BY user_id ORDER BY is_total, positivity DESC, region, state, district, municipality
       ) AS row_no,
       tests, positives, positivity, beds, stock
FROM totals

WITH rules AS (
  SELECT user_id, if(len(filters) > 1, policy_id, NULL) AS unit, unnest(filters, max_depth := 2)
  FROM access_policies
), cells AS (
  SELECT coalesce(state, '') AS state, source, field, sum(val) AS total, count(*) AS facts
  FROM indicator_facts GROUP BY ALL
), verdicts AS (
  SELECT user_id, unit, state, source, dimension, if(dimension = 'state', state, source) AS value,
         coalesce(bool_or(all_values), false) AS unlimited,
         list_distinct(flatten(list(include_values))) AS included,
         list_distinct(flatten(list(exclude_values))) AS excluded
  FROM rules, (SELECT DISTINCT state, source FROM cells)
  WHERE dimension IN ('state', 'source')
  GROUP BY ALL
), grants AS (
  SELECT DISTINCT user_id, state, source FROM verdicts
  WHERE unlimited OR (if(len(included) > 0, list_contains(included, value), len(excluded) > 0)
                      AND NOT list_contains(excluded, value))
  GROUP BY user_id, unit, state, source HAVING count(*) = 2
)
SELECT user_id, field, sum(total) AS total, sum(facts)::BIGINT AS facts
FROM cells JOIN grants USING (state, source)
GROUP BY ALL

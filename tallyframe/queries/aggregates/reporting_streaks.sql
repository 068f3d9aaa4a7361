WITH facts AS (
  SELECT field, nullif(state, '') AS state, nullif(facility, '') AS facility,
         date_trunc('week', real_date)::DATE AS monday, val
  FROM indicator_facts WHERE real_date BETWEEN '2020-01-01' AND '2021-12-31'
), reported AS (
  SELECT field, CASE grouping(state, facility) WHEN 0 THEN 'facility' WHEN 1 THEN 'state' ELSE 'all' END AS group_level,
         state, facility, monday, sum(val) AS val
  FROM facts GROUP BY field, monday, ROLLUP (state, facility)
), numbered AS (
  SELECT *, monday - 7 * (row_number() OVER w)::INT AS run, (monday - lag(monday) OVER w) // 7 - 1 AS gap
  FROM reported WINDOW w AS (PARTITION BY field, group_level, state, facility ORDER BY monday)
), runs AS (
  SELECT field, group_level, state, facility, run, sum(val) AS val, count(*) AS length,
         min(monday) AS first_monday, max(gap) AS gap
  FROM numbered GROUP BY ALL
)
SELECT field, group_level, state, facility, sum(val) AS total, sum(length)::BIGINT AS weeks,
       max(length) AS longest_streak, first(first_monday ORDER BY length DESC, first_monday) AS streak_start,
       coalesce(max(gap), 0) AS longest_gap
FROM runs GROUP BY ALL

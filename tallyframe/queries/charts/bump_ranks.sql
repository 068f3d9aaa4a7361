WITH RECURSIVE sums AS (
  SELECT facility, date_trunc('month', real_date)::DATE AS month_start, sum(val) AS val
  FROM indicator_facts
  WHERE field = 'births' AND facility <> '' AND real_date BETWEEN '2020-01-01' AND '2021-12-31' GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM sums
), grid AS (
  SELECT f.facility, months.month_start, val
  FROM (SELECT DISTINCT facility FROM sums) f CROSS JOIN months
  LEFT JOIN sums s ON s.facility IS NOT DISTINCT FROM f.facility AND s.month_start = months.month_start
), ranked AS (
  SELECT facility, month_start, coalesce(grid.val, 0) AS val,
         (row_number() OVER (ORDER BY coalesce(grid.val, 0) DESC, facility) - 1)::INT AS rank_no
  FROM grid WHERE month_start = (SELECT min(month_start) FROM months) QUALIFY rank_no < 25
  UNION ALL
  SELECT g.facility, g.month_start, coalesce(g.val, 0),
         row_number() OVER (ORDER BY coalesce(g.val, 0) DESC, rank_no) - 1
  FROM ranked r JOIN grid g ON g.facility = r.facility AND g.month_start = r.month_start + INTERVAL 1 MONTH
)
SELECT * FROM ranked

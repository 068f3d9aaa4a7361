WITH facts AS (
  SELECT field, facility, real_date, count(*) AS n FROM indicator_facts
  WHERE real_date BETWEEN '2020-01-01' AND '2021-12-31' GROUP BY ALL
), grid AS (
  SELECT field, facility, coalesce(facts.n, 0) AS n,
         count(*) OVER (PARTITION BY field, facility, facts.n) AS frequency
  FROM (SELECT DISTINCT field, facility FROM facts WHERE facility <> '')
  JOIN (SELECT DISTINCT field, real_date FROM facts) USING (field)
  LEFT JOIN facts USING (field, facility, real_date)
)
SELECT field, facility, count(*) AS periods, sum(n)::BIGINT AS total, total // periods AS average,
       min(n) AS min_count, max(n) AS max_count, first(n ORDER BY frequency DESC, n) AS mode_count,
       stddev_pop(n) AS deviation,
       if(periods < 5, 0, round_even(round(4 * greatest(0, 1 - deviation / avg(n)), 11), 0))::INT AS score,
       periods >= 5 AS success
FROM grid GROUP BY field, facility

SELECT coalesce(f.source, 'ALL_SOURCES') AS source, grouping(f.source) = 1 AS is_total,
       count(DISTINCT loaded_at) AS runs, min(loaded_at) AS first_run, max(loaded_at) AS last_run,
       (epoch(last_run) - epoch(first_run)) / 3600 / nullif(runs - 1, 0) AS mean_gap_hours,
       count(*) AS data_points, count(*) / max(count(*)) OVER () AS share
FROM indicator_facts f
GROUP BY ROLLUP (f.source)

SELECT group_name, count(*) AS indicators, count(field) AS with_data,
       coalesce(list(field ORDER BY field) FILTER (sources > 1), []) AS shared_fields
FROM indicator_catalog
LEFT JOIN (SELECT field, count(DISTINCT source) AS sources FROM indicator_facts GROUP BY ALL)
  ON field = indicator_id
WHERE group_name <> ''
GROUP BY group_name HAVING with_data > 0

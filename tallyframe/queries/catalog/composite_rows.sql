WITH children AS (
  SELECT indicator_id, required_dimensions, unnest(children) AS child,
         generate_subscripts(children, 1) AS position
  FROM indicator_catalog WHERE kind = 'COMPOSITE'
), complete AS (
  FROM children
  WHERE list_has_all([if(child.age_group <> '', 'age_group', NULL), if(child.sex <> '', 'sex', NULL)],
                     coalesce([name FOR name IN required_dimensions IF name <> ''], []))
  QUALIFY position = min(position) OVER (PARTITION BY indicator_id, child.field)
)
SELECT indicator_id, real_date, nullif(facility, '') AS facility,
       coalesce(nullif(child.age_group, ''), nullif(f.age_group, '')) AS age_group,
       coalesce(nullif(child.sex, ''), nullif(f.sex, '')) AS sex, sum(val) AS val, count(*) AS facts
FROM indicator_facts f JOIN complete ON f.field = child.field
GROUP BY ALL

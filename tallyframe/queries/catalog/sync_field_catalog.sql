WITH fields AS (
  SELECT field, list(DISTINCT source ORDER BY source) AS sources, count(*) AS facts,
         replace(if(starts_with(field, min(source) || '_'), field[length(min(source)) + 2:], field), '_', ' ')
           AS words
  FROM indicator_facts ANTI JOIN indicator_catalog ON field = indicator_id
  GROUP BY field
)
SELECT field, upper(words[:1]) || lower(words[2:]) AS label, 'SUM' AS kind, sources, facts FROM fields

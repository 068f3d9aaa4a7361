WITH spellings AS (
  SELECT dimension, coalesce(written, '') AS raw_value,
         trim(regexp_replace(raw_value, '[^\pL\pM\pN\pP\pS ]', '', 'g'), ' ') AS clean_value,
         count(*) AS row_count
  FROM feed_rows, LATERAL (VALUES ('sex', sex), ('age_group', age_group)) AS cell(dimension, written)
  GROUP BY ALL
)
SELECT dimension, raw_value, clean_value,
       (SELECT nullif(title, '') FROM code_lists WHERE list_name = dimension AND code = clean_value
        ORDER BY entry_no DESC LIMIT 1) AS canonical_value,
       row_count
FROM spellings

WITH cells AS (
  SELECT file_name,
         nullif(trim(regexp_replace(COLUMNS('^(region|state|district|municipality)$'),
                                    '[^\pL\pM\pN\pP\pS ]', '', 'g'), ' '), ''),
         trim(report_date, ' ') AS written_date,
         trim(replace(replace(val, ',', ''), '%', ''), ' ') AS written_value,
         trim(regexp_replace(strip_accents(lower(field)), '[^a-z0-9]+', '_', 'g'), '_') AS slug
  FROM feed_rows
), parsed AS (
  SELECT *, 'feed_' || nullif(slug, '') AS field,
         CASE WHEN regexp_full_match(written_date, '\d{4}(-\d\d){0,2}|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}')
              THEN try_strptime(written_date, ['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y', '%Y-%m', '%Y'])
         END::DATE AS real_date,
         CASE WHEN regexp_full_match(written_value, '-?\d+(\.\d+)?') THEN written_value::DOUBLE END AS val
  FROM cells
), judged AS (
  SELECT file_name,
         CASE WHEN coalesce(written_date, '') = '' THEN 'empty_date'
              WHEN real_date IS NULL THEN 'bad_date'
              WHEN written_value <> '' AND val IS NULL THEN 'bad_value'
              WHEN field IS NULL THEN 'bad_field'
              WHEN val IS NULL THEN 'no_data'
              ELSE 'accepted' END AS outcome
  FROM parsed
)
SELECT file_name, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM judged
GROUP BY file_name, outcome

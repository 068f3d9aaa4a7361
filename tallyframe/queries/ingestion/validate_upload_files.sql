WITH lines AS (
  SELECT file_path, line_no, line_no = min(line_no) OVER file AS is_header,
         if(contains(arg_min(line, line_no) OVER file, ';'), ';', ',') AS sep,
         if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line) || sep AS record,
         '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep AS cell
  FROM file_lines WHERE folder = 'uploads'
  WINDOW file AS (PARTITION BY file_path)
), split AS (
  SELECT file_path, line_no, is_header,
         CASE WHEN regexp_full_match(record, '(' || cell || ')+') THEN
           [trim(if(c[1] = '"', replace(c[2:-2], '""', '"'), c), ' ')
            FOR c IN regexp_extract_all(record, cell, 1)]
         END AS cells
  FROM lines
), headers AS (
  SELECT file_path, coalesce(cells, []) AS names FROM split WHERE is_header
), records AS (
  SELECT * FROM split JOIN headers USING (file_path) WHERE NOT is_header
), counts AS (
  SELECT file_path, count(*) AS data_lines, count(*) FILTER (cells IS NULL) AS broken_lines,
         count(*) FILTER (len(cells) <> len(names)) AS ragged_lines,
         count(*) FILTER (cells IS NOT NULL AND list_contains(names, 'date') AND try_cast(
           regexp_extract(cells[list_position(names, 'date')], '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
         ) AS bad_dates
  FROM records GROUP BY ALL
)
SELECT file_path,
       [name FOR name IN mandatory IF NOT list_contains(names, name)] AS missing,
       list_filter(names, lambda name, i: name <> ''
         AND NOT (list_contains(mandatory, name) AND list_position(names, name) = i)) AS extra,
       len([name FOR name IN names IF name = '']) AS unnamed,
       coalesce(COLUMNS('_lines$|^bad_dates$'), 0)
FROM (SELECT *, ['date', 'state', 'municipality', 'facility'] AS mandatory FROM headers)
LEFT JOIN counts USING (file_path)

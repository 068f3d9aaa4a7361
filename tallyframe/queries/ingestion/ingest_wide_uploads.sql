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
), long AS (
  SELECT nullif(cells[list_position(names, 'state')], '') AS state,
         nullif(cells[list_position(names, 'municipality')], '') AS municipality,
         nullif(cells[list_position(names, 'facility')], '') AS facility,
         try_cast(regexp_extract(cells[list_position(names, 'date')], '^\d{4}-\d\d-\d\d$') AS DATE)
           AS real_date,
         name[8:] AS column_name, cells[list_position(names, name)] AS cell,
         regexp_full_match(cell, '-?\d+(\.\d+)?') AS is_number
  FROM records, unnest(list_distinct(names)) AS wildcard(name)
  WHERE starts_with(name, '*field_')
)
SELECT state, municipality, facility, real_date,
       trim(regexp_replace(strip_accents(lower('upload_' || column_name || '_' || if(is_number, '', cell))),
                           '[^a-z0-9]+', '_', 'g'), '_') AS field,
       sum(if(is_number, try_cast(cell AS DOUBLE), 1)) AS val
FROM long
WHERE real_date IS NOT NULL AND cell <> ''
GROUP BY ALL

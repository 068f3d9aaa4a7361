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
), seen AS (
  SELECT flatten(list(names ORDER BY file_path DESC)) AS all_names FROM headers
), layout AS (
  SELECT coalesce(list_filter(all_names, lambda name, i: name <> '' AND list_position(all_names, name) = i),
                  []) AS merged
  FROM seen
)
SELECT file_path, line_no, [coalesce(cells[list_position(names, name)], '') FOR name IN merged] AS cells
FROM records, layout
WHERE records.cells IS NOT NULL
UNION ALL
SELECT '', 0, merged FROM layout

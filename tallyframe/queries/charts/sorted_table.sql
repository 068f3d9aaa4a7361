WITH result AS (
  SELECT nullif(f.state, '') AS state, nullif(f.facility, '') AS facility,
         grouping(nullif(f.facility, '')) = 1 AS is_total, sum(val) AS tests
  FROM indicator_facts f WHERE field = 'tests'
  GROUP BY nullif(f.state, ''), ROLLUP (nullif(f.facility, ''))
), keyed AS (
  SELECT *, array_to_string(list_transform(
              regexp_extract_all(lower(COLUMNS('^(state|facility)$')), '\d+|\D+'),
              lambda run: if(regexp_full_match(run, '\d{1,19}'), lpad(run, 20, '0'), run)), '') AS '\1_key'
  FROM result
)
SELECT row_number() OVER (ORDER BY state_key NULLS LAST, state, is_total, facility_key NULLS LAST, facility)
         AS row_no,
       (row_no + 49) // 50 AS page_no, state, facility, is_total, tests
FROM keyed

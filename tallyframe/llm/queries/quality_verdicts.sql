WITH parts AS (
  SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words,
    list_filter(string_split(t, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(len(words) - 2)) AS place,
    unnest(list_zip(words, words[2:], words[3:], true)) AS three
  FROM parts
), repeats AS (
  SELECT doc_id, count(DISTINCT place + step) AS n
  FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) r(step)
  GROUP BY doc_id
), stop_words AS (
  SELECT unnest([w, upper(w), upper(w[1]) || w[2:]]) AS word FROM unnest(string_split(
    'a an and are as at be by for from have he in is it not of on or that the this to was with '
    || 'als auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
    || 'au avec dans de du en est et la le les par pas pour que qui sur un une '
    || 'al con del el es las lo los no para por se su una y', ' ')) AS s(w)
), stops AS (
  SELECT doc_id, count(*) AS n FROM (SELECT doc_id, unnest(words) AS word FROM parts)
  WHERE word IN (FROM stop_words) GROUP BY doc_id
), counts AS (
  SELECT doc_id, len(words) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    greatest(n_words, 1) AS w, greatest(len(lines), 1) AS l,
    list_filter([
      if(n_words < 50, 'n_words', NULL),
      if(word_chars / w NOT BETWEEN 3 AND 12, 'mean_word_length', NULL),
      if(n_symbols / w > 0.1, 'symbols_per_word', NULL),
      if(len(list_filter(words, lambda x: regexp_matches(x, '\pL'))) / w < 0.8, 'letter_word_share', NULL),
      if(len(regexp_extract_all(t, '\p{Lu}')) / greatest(word_chars, 1) > 0.3, 'capital_share', NULL),
      if(coalesce(stops.n, 0) / w < 0.06, 'stop_word_share', NULL),
      if(n_repeat_words / w > 0.5, 'repeat_word_share', NULL),
      if(n_dup_lines / l > 0.5, 'dup_line_share', NULL),
      if(len(list_filter(lines, lambda x: regexp_matches(x, '^\s*[-*•‣◦▪–]\s'))) / l > 0.9, 'bullet_line_share', NULL),
      if(len(list_filter(lines, lambda x: regexp_matches(x, '(\.\.\.|…)[ \t\r]*$'))) / l > 0.3, 'ellipsis_line_share', NULL)
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT * EXCLUDE (w, l, failed_rules), len(failed_rules) = 0 AS kept, failed_rules FROM counts

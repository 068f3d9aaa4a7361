WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), words AS (
  SELECT lang, piece_no, unnest(list) AS word, generate_subscripts(list, 1) AS place
  FROM (SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS list FROM pieces)
), occurrences AS (
  SELECT lang, unnest([word, word || second, word || second || third, word || second || third || fourth]) AS phrase
  FROM (
    SELECT lang, word, ' ' || lead(word, 1) OVER w AS second, ' ' || lead(word, 2) OVER w AS third,
           ' ' || lead(word, 3) OVER w AS fourth
    FROM words WINDOW w AS (PARTITION BY piece_no ORDER BY place)
  )
), counts AS MATERIALIZED (
  SELECT lang, phrase, string_split(phrase, ' ') AS list, count(*) AS f
  FROM occurrences WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING count(*) >= 30
), inner_phrases AS (
  SELECT lang, array_to_string(list[i : j], ' ') AS phrase, max(f) AS longer
  FROM counts, range(1, 4) AS starts(i), range(2, 5) AS ends(j)
  WHERE i < j AND j <= len(list) AND j - i + 1 < len(list)
  GROUP BY 1, 2
), cuts AS MATERIALIZED (
  SELECT lang, phrase, f AS a, k,
         array_to_string(list[: k], ' ') AS head, array_to_string(list[k + 1 :], ' ') AS rest
  FROM (SELECT *, unnest(range(1, len(list))) AS k FROM counts) LEFT JOIN inner_phrases USING (lang, phrase)
  WHERE 100 * coalesce(longer, 0) < 80 * f
), weakest_cuts AS (
  SELECT lang, phrase, a, l, r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
  FROM cuts
  LEFT JOIN (SELECT lang, phrase AS head, f AS l FROM counts) USING (lang, head)
  LEFT JOIN (SELECT lang, phrase AS rest, f AS r FROM counts) USING (lang, rest)
  QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest_cuts JOIN (SELECT lang, count(*) AS n FROM words GROUP BY lang) USING (lang)
QUALIFY rank <= 2000

-- The columns of the quality verdicts that do not depend on calibration.
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
         regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(whole, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), repeated AS (
  SELECT doc, start
  FROM (SELECT doc, unnest(range(1, len(words) - 6)) AS start,
               unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS eight
        FROM docs)
  QUALIFY count(*) OVER (PARTITION BY doc, eight) > 1
), covered AS (
  SELECT doc, count(DISTINCT word) AS n
  FROM (SELECT doc, unnest(range(start, start + 8)) AS word FROM repeated)
  GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)

-- The columns of the document likelihoods that come from counts of whole words.
-- The empty token stands for the end of a document.
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, doc_id, text,
         crc32(doc_id::VARCHAR) % 7 IS NOT DISTINCT FROM 2 AS held_out
  FROM documents
), tokens AS (
  SELECT doc, doc_id, held_out,
         unnest(regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') || ['']) AS token
  FROM docs
), counts AS (
  SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
  SELECT coalesce(sum(c), 0)::BIGINT AS total, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, total AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (total + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc, doc_id, held_out, total

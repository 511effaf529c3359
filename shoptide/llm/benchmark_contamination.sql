WITH texts AS (
  SELECT *,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents)
), docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, id AS doc_id, words FROM texts WHERE NOT is_item
), items AS (
  SELECT id AS item_id, words, least(len(words), 10) AS width
  FROM texts WHERE is_item AND len(words) > 0
), windows AS (
  SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
  FROM items
), places AS (
  SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS start,
         unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
  FROM docs, (SELECT DISTINCT width FROM items)
), hits AS (
  SELECT doc, count(DISTINCT word) AS n_hit,
         list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
  FROM (SELECT doc, item_id, unnest(range(start, start + width)) AS word
        FROM places JOIN windows USING (words))
  GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)

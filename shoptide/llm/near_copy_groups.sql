WITH RECURSIVE docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, doc_id,
         list_distinct([array_to_string(words[i:i + 4], ' ')
                        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)])
           AS shingles
  FROM (SELECT doc_id,
               regexp_extract_all(
                 translate(coalesce(text, ''),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                 '[^\x20\x09-\x0D]+') AS words
        FROM documents)
), holders AS (
  SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
  SELECT a.doc AS source, b.doc AS target
  FROM holders a JOIN holders b USING (shingle)
  GROUP BY a.doc, b.doc, a.size, b.size
  HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
  SELECT doc AS source, doc AS target FROM docs
  UNION
  SELECT reach.source, links.target FROM reach JOIN links ON reach.target = links.source
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, min(other.doc_id) AS component_id,
       count(*) AS component_size
FROM reach JOIN docs own ON own.doc = source JOIN docs other ON other.doc = target
GROUP BY own.doc, own.doc_id, n_shingles

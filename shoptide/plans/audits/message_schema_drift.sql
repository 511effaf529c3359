WITH objects AS (
  SELECT appended_at::DATE AS arrival_date, doc,
         ['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand',
          'price', 'user_id', 'user_session'] AS expected
  FROM decoded_messages
  WHERE doc IS NOT NULL
)
SELECT arrival_date, field_name,
       CASE coalesce(json_type(doc, '/' || field_name), 'absent')
         WHEN 'absent' THEN 'absent'
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'BIGINT' THEN 'integer'
         WHEN 'UBIGINT' THEN 'integer'
         WHEN 'DOUBLE' THEN 'float'
         ELSE lower(json_type(doc, '/' || field_name)) END AS value_kind,
       count(*) AS message_count, list_contains(expected, field_name) AS in_schema
FROM (SELECT *, unnest(list_distinct(json_keys(doc) || expected)) AS field_name FROM objects)
GROUP BY ALL

-- Each message with its JSON object, if it is one, and its typed fields.
WITH objects AS (
  SELECT partition_id, msg_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, msg_value,
         CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
  FROM (SELECT *, try(decode(msg_value)) AS body FROM topic_messages)
)
SELECT *,
       doc ->> 'event_time' AS event_time,
       doc ->> 'event_type' AS event_type,
       CASE WHEN json_type(doc, 'product_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'product_id' AS BIGINT) END AS product_id,
       CASE WHEN json_type(doc, 'category_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'category_id' AS BIGINT) END AS category_id,
       doc ->> 'category_code' AS category_code,
       doc ->> 'brand' AS brand,
       CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'price')::DOUBLE END AS price,
       CASE WHEN json_type(doc, 'user_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'user_id' AS BIGINT) END AS user_id,
       doc ->> 'user_session' AS user_session
FROM objects

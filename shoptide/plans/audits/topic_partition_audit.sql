WITH steps AS (
  SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1
              AS skipped
  FROM topic_messages
), hottest AS (
  SELECT partition_id, msg_key AS hot_key, count(*) AS hot_count
  FROM topic_messages
  WHERE msg_key IS NOT NULL
  GROUP BY partition_id, msg_key
  QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partition_id, count(*) AS message_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS gap_count, count(*) - count(msg_key) AS null_keys,
       decode(hot_key) AS top_key, coalesce(hot_count, 0) AS top_key_count
FROM steps LEFT JOIN hottest USING (partition_id)
GROUP BY partition_id, hot_key, hot_count

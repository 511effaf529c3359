WITH saved AS (
  SELECT max(event_ts) - INTERVAL 2 MINUTE AS watermark
  FROM valid_messages
  WHERE appended_at < TIMESTAMP '2024-03-29 18:05:30'
)
SELECT strftime(minute, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(minute + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       event_type, count(*) AS event_count
FROM valid_messages
WHERE appended_at < TIMESTAMP '2024-03-29 18:05:30'
   OR coalesce(minute + INTERVAL 1 MINUTE > (SELECT watermark FROM saved), true)
GROUP BY minute, event_type

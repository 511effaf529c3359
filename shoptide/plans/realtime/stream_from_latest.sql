SELECT strftime(minute, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(minute + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       event_type, count(*) AS event_count
FROM valid_messages
WHERE appended_at >= TIMESTAMP '2024-03-31'
GROUP BY minute, event_type

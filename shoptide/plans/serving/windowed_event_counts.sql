SELECT strftime(minute, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(minute + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       event_type, count(*) AS event_count
FROM (SELECT date_trunc('minute', event_ts) AS minute, event_type FROM valid_history)
GROUP BY minute, event_type

SELECT batch_date,
       strftime(minute, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(minute + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       event_type,
       (sum(count(*)) OVER (PARTITION BY minute, event_type ORDER BY batch_date))::BIGINT
         AS event_count
FROM daily_batches
WHERE NOT is_late
GROUP BY batch_date, minute, event_type

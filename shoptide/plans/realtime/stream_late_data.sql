SELECT minute AS window_start, event_type,
       count(*) FILTER (NOT is_late) AS event_count, count(*) FILTER (is_late) AS late_count
FROM daily_batches
GROUP BY ALL

SELECT date_trunc('minute', event_ts) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, event_type, count(*) AS event_count
FROM (SELECT event_ts, event_type FROM valid_history WHERE event_ts < TIMESTAMP '2024-03-29'
      UNION ALL
      SELECT event_ts, event_type FROM valid_messages WHERE event_ts >= TIMESTAMP '2024-03-29')
GROUP BY window_start, event_type

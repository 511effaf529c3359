SELECT date_trunc('minute', event_ts) AS window_start, event_type,
       count(*) FILTER (NOT streamed) AS batch_count, count(*) FILTER (streamed) AS stream_count,
       stream_count - batch_count AS difference,
       CASE WHEN stream_count = 0 THEN 'batch_only'
            WHEN batch_count = 0 THEN 'stream_only'
            WHEN difference = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM (SELECT event_ts, event_type, false AS streamed FROM valid_history
      UNION ALL
      SELECT event_ts, event_type, true FROM valid_messages)
WHERE event_ts >= TIMESTAMP '2024-03-28' AND event_ts < TIMESTAMP '2024-04-01'
GROUP BY window_start, event_type

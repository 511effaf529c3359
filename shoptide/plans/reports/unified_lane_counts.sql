SELECT hour_start, event_type, lane, count(*) AS event_count,
       (sum(count(*)) OVER (PARTITION BY event_type ORDER BY hour_start))::BIGINT AS running_total
FROM (SELECT date_trunc('hour', event_ts) AS hour_start, event_type, 'batch' AS lane
      FROM valid_history WHERE event_ts < TIMESTAMP '2024-04-01'
      UNION ALL
      SELECT hour_start, event_type, 'stream'
      FROM valid_messages WHERE event_ts >= TIMESTAMP '2024-04-01')
GROUP BY hour_start, event_type, lane

WITH judged AS (
  SELECT minute + INTERVAL 1 MINUTE AS window_end,
         max(event_ts) OVER (ORDER BY epoch_us(appended_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
  FROM valid_messages
  WHERE event_ts <= appended_at + INTERVAL 24 HOUR
), counted AS (
  SELECT delay_minutes, (SELECT count(*) FROM judged) AS event_count,
         (SELECT count(*) FROM judged WHERE window_end <= front - to_minutes(delay_minutes))
           AS late_count
  FROM (VALUES (0), (1), (2), (5), (10), (60), (1440)) AS delays (delay_minutes)
)
SELECT *, 100 * late_count / nullif(event_count, 0) AS late_pct FROM counted

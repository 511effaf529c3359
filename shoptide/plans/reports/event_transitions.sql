WITH steps AS (
  SELECT event_type AS from_type, lead(event_type) OVER session AS to_type,
         date_diff('microsecond', event_ts, lead(event_ts) OVER session) / 1e6 AS gap
  FROM valid_history
  WHERE user_session IS NOT NULL
  WINDOW session AS (PARTITION BY user_session ORDER BY event_ts, seq)
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       median(gap) AS median_gap_seconds
FROM steps
GROUP BY from_type, to_type

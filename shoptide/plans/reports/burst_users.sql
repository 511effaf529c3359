WITH spans AS (
  SELECT user_id, event_ts, count(*) OVER () AS all_events,
         count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
                        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS events
  FROM valid_history
  WHERE user_id IS NOT NULL
)
SELECT user_id, max(events) AS peak_events,
       first(event_ts ORDER BY events DESC, event_ts) AS peak_start, count(*) AS event_count,
       100 * count(*) / all_events AS share_pct
FROM spans
GROUP BY user_id, all_events
HAVING peak_events >= 20

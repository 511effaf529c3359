SELECT bought.seq, bought.user_id, bought.product_id, bought.event_ts AS purchased_at,
       count(seen.seq) AS views, min(seen.event_ts) AS first_view_at,
       max(seen.event_ts) AS last_view_at,
       date_diff('microsecond', min(seen.event_ts), bought.event_ts) / 1e6 AS lag_seconds
FROM valid_history AS bought
LEFT JOIN valid_history AS seen
  ON seen.event_type = 'view' AND seen.user_id = bought.user_id
    AND seen.product_id = bought.product_id
 AND seen.event_ts BETWEEN bought.event_ts - INTERVAL 168 HOUR AND bought.event_ts
WHERE bought.event_type = 'purchase'
GROUP BY bought.seq, bought.user_id, bought.product_id, bought.event_ts

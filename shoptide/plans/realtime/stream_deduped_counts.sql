SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, event_type,
       count(*) AS event_count
FROM (SELECT DISTINCT minute, event_ts, event_type, product_id, category_id, category_code, brand,
                      price, user_id, user_session
      FROM valid_messages)
GROUP BY minute, event_type

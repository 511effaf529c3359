-- The messages whose event has a type and a readable time.
SELECT *, date_trunc('minute', event_ts) AS minute, date_trunc('hour', event_ts) AS hour_start,
       CASE WHEN price BETWEEN 0 AND 1e9 AND NOT isnan(price) THEN price END AS usable_price
FROM (SELECT *, readable_time(event_time) AS event_ts FROM decoded_messages)
WHERE event_type IS NOT NULL AND event_ts IS NOT NULL

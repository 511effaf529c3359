-- The exported events that have a type and a readable time.
SELECT *, event_ts::DATE AS event_date,
       CASE WHEN price BETWEEN 0 AND 1e9 AND NOT isnan(price) THEN price END AS usable_price
FROM (SELECT *, readable_time(event_time) AS event_ts FROM csv_data_lines)
WHERE event_type IS NOT NULL AND event_ts IS NOT NULL

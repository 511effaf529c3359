WITH numbered AS (
  SELECT date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS arrival_hour,
         row_number() OVER (PARTITION BY event_ts, event_type, product_id, category_id,
                                         category_code, brand, price, user_id, user_session
                            ORDER BY appended_at) AS copy_no
  FROM valid_messages
)
SELECT arrival_hour, count(*) AS event_count, count(*) FILTER (copy_no > 1) AS resent_count,
       100 * resent_count / event_count AS resent_pct
FROM numbered
GROUP BY arrival_hour

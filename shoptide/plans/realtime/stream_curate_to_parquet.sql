SELECT partition_id, msg_offset, appended_at, event_ts, event_ts::DATE AS event_date, event_type,
       product_id, category_id, category_code, brand, if(isnan(price), NULL, price) AS price,
       user_id, user_session
FROM valid_messages

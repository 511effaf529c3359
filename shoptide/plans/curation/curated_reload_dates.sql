SELECT origin, event_date, event_ts, event_type, product_id, category_id, category_code, brand,
       if(isnan(price), NULL, price) AS price, user_id, user_session
FROM reloaded_history

SELECT event_ts, event_ts::DATE AS event_date, event_type, product_id, category_id, category_code,
       brand, if(isnan(price), NULL, price) AS price, user_id, user_session,
       bool_and(streamed) AS inserted
FROM (SELECT *, false AS streamed FROM valid_history
      UNION ALL BY NAME
      SELECT *, true AS streamed FROM valid_messages)
GROUP BY ALL

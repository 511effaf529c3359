SELECT cart.partition_id, cart.msg_offset, cart.user_id, cart.product_id,
       cart.event_ts AS carted_at, min(purchase.event_ts) AS purchased_at,
       count(purchase.event_ts) > 0 AS converted
FROM valid_messages AS cart
LEFT JOIN valid_messages AS purchase
  ON purchase.event_type = 'purchase'
 AND purchase.user_id = cart.user_id AND purchase.product_id = cart.product_id
 AND purchase.event_ts BETWEEN cart.event_ts AND cart.event_ts + INTERVAL 30 MINUTE
WHERE cart.event_type = 'cart' AND cart.user_id IS NOT NULL AND cart.product_id IS NOT NULL
GROUP BY ALL

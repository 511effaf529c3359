WITH known AS (
  SELECT * FROM valid_history WHERE event_ts < TIMESTAMP '2024-04-01'
), carts AS (
  SELECT user_id, product_id, event_ts AS carted_at, usable_price AS cart_price
  FROM known
  WHERE event_type = 'cart'
  QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_ts DESC, seq DESC) = 1
)
SELECT user_id, product_id, carted_at, cart_price AS price,
       count(*) FILTER (event_type = 'view' AND event_ts > carted_at) AS later_views
FROM carts JOIN known USING (user_id, product_id)
WHERE carted_at <= TIMESTAMP '2024-03-31'
GROUP BY user_id, product_id, carted_at, cart_price
HAVING NOT bool_or(event_type IN ('purchase', 'remove_from_cart') AND event_ts >= carted_at)

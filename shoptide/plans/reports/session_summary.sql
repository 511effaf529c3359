SELECT user_session,
       last(user_id ORDER BY event_ts, seq) FILTER (user_id IS NOT NULL) AS user_id,
       min(event_ts) AS started_at, max(event_ts) AS ended_at,
       first(product_id ORDER BY event_ts, seq) FILTER (product_id IS NOT NULL) AS entry_product,
       last(product_id ORDER BY event_ts, seq) FILTER (product_id IS NOT NULL) AS exit_product,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM valid_history
WHERE user_session IS NOT NULL
GROUP BY user_session

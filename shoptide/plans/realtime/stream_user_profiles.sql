SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue,
       last(product_id ORDER BY event_ts, product_id)
         FILTER (event_type = 'view' AND product_id IS NOT NULL) AS last_viewed_product
FROM valid_messages
WHERE user_id IS NOT NULL
GROUP BY user_id

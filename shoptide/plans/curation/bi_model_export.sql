SELECT event_date, product_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue,
       count(DISTINCT user_id) AS users
FROM valid_history
GROUP BY ALL

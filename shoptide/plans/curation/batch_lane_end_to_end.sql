SELECT event_date, product_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase' AND price BETWEEN 0 AND 1e9), 0)
         AS revenue,
       count(DISTINCT user_id) AS users
FROM reloaded_history
GROUP BY ALL

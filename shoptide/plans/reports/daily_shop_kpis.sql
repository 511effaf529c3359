SELECT event_date, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue,
       buyers / nullif(users, 0) AS buyer_rate
FROM valid_history
GROUP BY event_date

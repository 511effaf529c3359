SELECT readable_time(event_time)::DATE AS event_date, count(*) AS row_count,
       count(*) - count(event_type) AS null_types,
       count(*) FILTER (event_type NOT IN ('view', 'cart', 'purchase')) AS other_types,
       count(*) - count(product_id) AS null_products,
       count(*) - count(category_code) AS null_category_codes,
       count(*) - count(brand) AS null_brands,
       count(*) - count(user_id) AS null_users,
       count(*) - count(user_session) AS null_sessions,
       count(*) - count(*) FILTER (price BETWEEN 0 AND 1e9 AND NOT isnan(price)) AS bad_prices,
       count(*) - count(DISTINCT row(event_time, event_type, product_id, category_id, category_code,
                                     brand, price, user_id, user_session)) AS repeats
FROM shop_events
GROUP BY ALL

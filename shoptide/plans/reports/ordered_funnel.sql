WITH viewed AS (
  SELECT *, min(event_ts) FILTER (event_type = 'view')
              OVER (PARTITION BY user_session, product_id) AS first_view
  FROM valid_history
  WHERE user_session IS NOT NULL AND product_id IS NOT NULL
), carted AS (
  SELECT *, min(event_ts) FILTER (event_type = 'cart' AND event_ts >= first_view)
              OVER (PARTITION BY user_session, product_id) AS first_cart
  FROM viewed
  WHERE first_view IS NOT NULL
), journeys AS (
  SELECT first_view, first_cart, bool_or(event_type = 'purchase' AND event_ts >= first_cart)
           AS bought
  FROM carted
  GROUP BY user_session, product_id, first_view, first_cart
)
SELECT first_view::DATE AS view_date, count(*) AS viewed, count(first_cart) AS carted,
       count(*) FILTER (bought) AS purchased, carted / viewed AS cart_rate,
       purchased / nullif(carted, 0) AS purchase_rate
FROM journeys
GROUP BY view_date

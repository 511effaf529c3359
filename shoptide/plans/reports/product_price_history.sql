WITH prices AS (
  SELECT product_id, event_ts AS valid_from, arg_max(usable_price, seq) AS price
  FROM valid_history
  WHERE product_id IS NOT NULL AND usable_price IS NOT NULL
  GROUP BY ALL
), changes AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
  FROM prices
  QUALIFY price IS DISTINCT FROM previous_price
)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, previous_price
FROM changes

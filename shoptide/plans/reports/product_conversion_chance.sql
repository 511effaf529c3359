WITH RECURSIVE entries AS (
  SELECT product_id, lead(event_type) OVER session AS next_type,
         lead(product_id) OVER session AS next_product
  FROM valid_history
  WHERE user_session IS NOT NULL
    AND (event_type = 'purchase' OR event_type = 'view' AND product_id IS NOT NULL)
  WINDOW session AS (PARTITION BY user_session ORDER BY event_ts, seq)
  QUALIFY NOT bool_or(event_type = 'purchase') OVER session
), chances (steps, page, chance) AS (
  SELECT DISTINCT 0, product_id, 0::DOUBLE FROM entries
  UNION ALL
  SELECT here.steps + 1, here.page,
         avg(CASE next_type WHEN 'purchase' THEN 1 WHEN 'view' THEN there.chance ELSE 0 END)
  FROM chances AS here
  JOIN entries ON product_id = here.page
  LEFT JOIN chances AS there ON there.page = next_product
  WHERE here.steps < 10
  GROUP BY here.steps, here.page
)
SELECT product_id, count(*) AS step_count, count(*) FILTER (next_type = 'purchase') AS direct_buys,
       chance AS buy_chance
FROM entries JOIN chances ON page = product_id AND steps = 10
GROUP BY product_id, chance

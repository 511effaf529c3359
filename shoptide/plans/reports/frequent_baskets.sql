WITH RECURSIVE bought AS (
  SELECT DISTINCT user_session, product_id
  FROM valid_history
  WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL
), subsets (user_session, ids) AS (
  SELECT user_session, [product_id] FROM bought
  UNION ALL
  SELECT user_session, ids || [product_id]
  FROM subsets JOIN bought USING (user_session)
  WHERE product_id > ids[-1] AND len(ids) < 4
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT user_session) FROM bought) AS support
FROM subsets
WHERE len(ids) >= 2
GROUP BY ids
HAVING count(*) >= 3

WITH viewed AS (
  SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
  FROM valid_history
  WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_session, product_id
)
SELECT this.product_id,
       (row_number() OVER (PARTITION BY this.product_id
                           ORDER BY count(*) DESC, other.product_id))::INT AS partner_rank,
       other.product_id AS other_product_id, count(*) AS shared_sessions,
       count(*) * (SELECT count(DISTINCT user_session) FROM viewed)
         / (this.sessions * other.sessions) AS lift
FROM viewed AS this JOIN viewed AS other USING (user_session)
WHERE this.product_id <> other.product_id
GROUP BY this.product_id, other.product_id, this.sessions, other.sessions
HAVING count(*) >= 2
QUALIFY partner_rank <= 5

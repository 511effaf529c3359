WITH buyers AS (
  SELECT user_id, (DATE '2024-04-01' - max(event_date))::INT AS recency_days,
         count(DISTINCT event_ts) AS frequency,
         coalesce(sum(round(usable_price::VARCHAR::DECIMAL(30, 15) * 100)), 0)::BIGINT
           AS spend_cents
  FROM valid_history
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_ts < TIMESTAMP '2024-04-01'
  GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers

WITH marked AS (
  SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                       + INTERVAL 30 MINUTE AS starts_anew
  FROM valid_messages
  WHERE user_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
  FROM marked
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM numbered
GROUP BY user_id, visit

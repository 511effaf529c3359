WITH visits AS (
  SELECT DISTINCT user_id, event_date AS seen_on,
         min(event_date) OVER (PARTITION BY user_id) AS first_seen_on
  FROM valid_history
  WHERE user_id IS NOT NULL
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (seen_on = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (seen_on > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_seen_on = event_date) AS new_users
FROM (SELECT DISTINCT seen_on AS event_date FROM visits)
JOIN visits ON seen_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date

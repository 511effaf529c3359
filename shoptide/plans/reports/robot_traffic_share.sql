WITH robots AS (
  SELECT DISTINCT user_id, true AS is_robot
  FROM valid_history
  QUALIFY lead(event_ts, 19) OVER (PARTITION BY user_id ORDER BY event_ts)
    < event_ts + INTERVAL 1 MINUTE
)
SELECT event_date, event_type, count(*) AS event_count, count(is_robot) AS robot_count,
       100 * robot_count / event_count AS robot_pct
FROM valid_history LEFT JOIN robots USING (user_id)
GROUP BY event_date, event_type

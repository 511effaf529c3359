WITH RECURSIVE seen AS (
  SELECT DISTINCT user_id, nullif(user_session, '') AS session
  FROM valid_history
  WHERE user_id IS NOT NULL
), links AS (
  SELECT DISTINCT one.user_id AS from_user, another.user_id AS to_user
  FROM seen AS one JOIN seen AS another USING (session)
), reachable (user_id, reached) AS (
  SELECT user_id, user_id FROM seen
  UNION
  SELECT user_id, to_user FROM reachable JOIN links ON from_user = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id

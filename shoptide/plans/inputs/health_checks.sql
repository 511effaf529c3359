-- The status of every job at every poll.
WITH checks AS (
  SELECT polled_at, http_status, try_cast(reply_text AS JSON) AS reply,
         unnest((SELECT list(job) FROM monitored_jobs AS job), recursive := true)
  FROM master_polls
), judged AS (
  SELECT polled_at, app_name, (epoch_us(polled_at) - epoch_us(modified_at)) / 60e6 AS age,
         CASE WHEN NOT coalesce(http_status < 400 AND json_type(reply) = 'OBJECT', false)
                THEN 'unreachable'
              WHEN NOT coalesce(list_contains(reply ->> '$.activeapps[*].name', app_name), false)
                THEN 'down'
              WHEN modified_at IS NULL THEN 'missing'
              WHEN age > 10 THEN 'stale'
              ELSE 'healthy' END AS status
  FROM checks
  ASOF LEFT JOIN sink_files ON checks.output_dir = sink_files.output_dir
    AND polled_at >= modified_at
)
SELECT make_timestamp(epoch_us(polled_at)) AS polled_at, app_name, status,
       CASE WHEN status IN ('stale', 'healthy') THEN age END AS age_minutes,
       CASE status WHEN 'healthy' THEN 'ok' WHEN 'stale' THEN 'warning' ELSE 'error' END AS severity
FROM judged

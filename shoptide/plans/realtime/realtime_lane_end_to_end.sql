WITH windows AS (
  SELECT date_trunc('minute', event_ts) AS minute, event_type, count(*) AS events
  FROM valid_csv_records
  GROUP BY ALL
)
SELECT event_type, sum(events)::BIGINT AS total, count(*) AS window_count,
       min(minute) AS first_window, max(minute) AS last_window, max(events) AS peak_count,
       100 * sum(events) / sum(sum(events)) OVER () AS share_pct
FROM windows
GROUP BY event_type

WITH winners AS (
  SELECT window_start, event_type, arg_max(event_count, line_no) AS events,
         row_number() OVER (ORDER BY window_start DESC, event_type) <= 20 AS recent
  FROM log_records
  GROUP BY window_start, event_type
), grid AS (
  SELECT window_start, unnest((SELECT list(DISTINCT event_type) FROM winners)) AS event_type
  FROM (SELECT DISTINCT window_start FROM winners)
), filled AS (
  SELECT window_start, event_type, coalesce(events, 0) AS event_count, recent
  FROM grid LEFT JOIN winners USING (window_start, event_type)
)
SELECT window_start, event_type, event_count,
       (sum(event_count) OVER (PARTITION BY event_type ORDER BY window_start))::BIGINT
         AS running_total,
       (sum(event_count) OVER (PARTITION BY event_type))::BIGINT AS type_total,
       100 * type_total / nullif(sum(event_count) OVER (), 0) AS share_pct,
       coalesce(recent, false) AS is_recent
FROM filled

WITH grid AS (
  SELECT window_start, unnest((SELECT list(DISTINCT event_type) FROM current_lines)) AS event_type
  FROM (SELECT DISTINCT window_start FROM current_lines)
)
SELECT window_start, event_type, coalesce(event_count, 0) AS event_count,
       (sum(coalesce(event_count, 0)) OVER (PARTITION BY event_type ORDER BY window_start))::BIGINT
         AS running_total
FROM grid LEFT JOIN current_lines USING (window_start, event_type)

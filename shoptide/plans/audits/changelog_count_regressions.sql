WITH compared AS (
  SELECT *, event_count < lag(event_count) OVER (PARTITION BY window_start, event_type
                                                 ORDER BY line_no) AS fell
  FROM typed_changelog
)
SELECT window_start, event_type, count(*) FILTER (fell) AS falls,
       min(line_no) FILTER (fell) AS first_fall_line, max(event_count) AS peak_count,
       arg_max(event_count, line_no) AS current_count, peak_count - current_count AS shortfall
FROM compared
GROUP BY window_start, event_type
HAVING falls > 0

-- The changelog lines with a readable start, their bounds as instants.
SELECT line_no, readable_time(window_start) AS window_start,
       readable_time(window_end) AS window_end,
       event_type, event_count
FROM kpi_changelog
WHERE readable_time(window_start) IS NOT NULL

SELECT grain, date_trunc(grain, window_start) AS period_start, event_type,
       sum(event_count)::BIGINT AS event_count, count(*) AS window_count,
       max(event_count) AS peak_count,
       first(window_start ORDER BY event_count DESC, window_start) AS peak_window
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM current_lines)
GROUP BY ALL

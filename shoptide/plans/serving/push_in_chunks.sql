SELECT request_no, count(*)::INT AS row_count, min(window_start) AS first_window,
       max(window_start) AS last_window, sum(event_count)::BIGINT AS event_sum,
       request_no % 10 <> 2 AS delivered
FROM (SELECT *, (row_number() OVER (ORDER BY window_start, event_type) + 99) // 100 AS request_no
      FROM current_lines)
GROUP BY request_no

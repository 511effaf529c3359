SELECT * EXCLUDE (line_no) FROM current_lines ORDER BY window_start, event_type

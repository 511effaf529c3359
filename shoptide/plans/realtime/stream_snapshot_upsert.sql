SELECT window_start, window_end, event_type, event_count, line_no FROM current_lines

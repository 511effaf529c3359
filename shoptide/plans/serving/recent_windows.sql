SELECT (row_number() OVER (ORDER BY window_start DESC, event_type))::INT AS row_rank,
       * EXCLUDE (line_no)
FROM current_lines
QUALIFY row_rank <= 20

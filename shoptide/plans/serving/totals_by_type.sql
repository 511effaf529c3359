SELECT event_type, upper(event_type[:1]) || lower(event_type[2:]) AS label,
       sum(event_count)::BIGINT AS total
FROM current_lines
GROUP BY event_type

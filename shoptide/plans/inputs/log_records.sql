-- The intact lines of the raw log.
WITH fields AS (
  SELECT line_no, doc ->> 'window_start' AS start_text, doc ->> 'window_end' AS end_text,
         doc ->> 'event_type' AS event_type,
         CASE WHEN json_type(doc, 'event_count') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(doc ->> 'event_count' AS BIGINT) END AS event_count
  FROM (SELECT line_no, try_cast(line_text AS JSON) AS doc FROM kpi_log_lines)
)
SELECT line_no, readable_time(start_text) AS window_start, readable_time(end_text) AS window_end,
       event_type, event_count
FROM fields
WHERE window_start IS NOT NULL AND event_type IS NOT NULL AND event_count IS NOT NULL

-- The last line of each window and type.
SELECT *
FROM typed_changelog
QUALIFY row_number() OVER (PARTITION BY window_start, event_type ORDER BY line_no DESC) = 1

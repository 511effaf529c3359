SELECT minute + INTERVAL 1 MINUTE AS gap_start, lead(minute) OVER (ORDER BY minute) AS gap_end,
       date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM (SELECT DISTINCT date_trunc('minute', window_start) AS minute FROM typed_changelog)
QUALIFY missing_minutes > 0

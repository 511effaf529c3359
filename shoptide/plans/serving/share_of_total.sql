WITH totals AS (
  SELECT event_type, sum(event_count) AS total, nullif(sum(sum(event_count)) OVER (), 0) AS whole
  FROM current_lines
  GROUP BY event_type
), shares AS (
  SELECT *, 100 * total / whole AS share_pct,
         printf('%.1f%%', round_even(1000 * total / whole, 0) / 10) AS share_text
  FROM totals
)
SELECT event_type, total::BIGINT AS total, share_pct,
       CASE WHEN share_pct < 5 THEN '' ELSE share_text END AS slice_label,
       event_type || ' (' || share_text || ')' AS legend_label
FROM shares

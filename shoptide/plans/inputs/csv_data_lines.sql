-- Each data line of the exports with its typed fields.
WITH split AS (
  SELECT file_name, line_no,
         regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM event_csv_lines
  WHERE line_no <> 0 AND line_text <> ''
), unquoted AS (
  SELECT file_name, line_no, len(raw) > 9 AS rejected,
         CASE WHEN len(raw) <= 9 THEN [
           nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
           FOR c IN raw
         ] END AS cells
  FROM split
)
SELECT file_name, line_no, rejected,
       cells[1] AS event_time,
       cells[2] AS event_type,
       CASE WHEN regexp_full_match(cells[3], '[+-]?\d+')
            THEN try_cast(cells[3] AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(cells[4], '[+-]?\d+')
            THEN try_cast(cells[4] AS BIGINT) END AS category_id,
       cells[5] AS category_code,
       cells[6] AS brand,
       CASE WHEN isfinite(try_cast(cells[7] AS DOUBLE)) THEN cells[7]::DOUBLE END AS price,
       CASE WHEN regexp_full_match(cells[8], '[+-]?\d+')
            THEN try_cast(cells[8] AS BIGINT) END AS user_id,
       cells[9] AS user_session
FROM unquoted

WITH trusted AS (
  SELECT * FROM valid_messages WHERE event_ts <= appended_at + INTERVAL 2 MINUTE
), dates AS (
  SELECT DISTINCT make_timestamp(epoch_us(appended_at))::DATE AS batch_date FROM topic_messages
), marks AS (
  SELECT batch_date,
         max(max(event_ts)) OVER (ORDER BY batch_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - INTERVAL 2 MINUTE AS watermark
  FROM dates LEFT JOIN trusted ON appended_at::DATE = batch_date
  GROUP BY batch_date
)
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, event_type,
       count(*) AS event_count
FROM trusted JOIN marks ON appended_at::DATE = batch_date
WHERE watermark IS NULL OR minute + INTERVAL 1 MINUTE > watermark
GROUP BY ALL

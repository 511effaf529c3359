-- The streamed events with one batch per arrival date. A batch judges lateness by the greatest
-- event time of all batches before the preceding one.
WITH dates AS (
  SELECT DISTINCT make_timestamp(epoch_us(appended_at))::DATE AS batch_date FROM topic_messages
), marks AS (
  SELECT batch_date,
         max(max(event_ts)) OVER (ORDER BY batch_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - INTERVAL 2 MINUTE AS watermark
  FROM dates LEFT JOIN valid_messages ON appended_at::DATE = batch_date
  GROUP BY batch_date
)
SELECT batch_date, minute, event_type,
       coalesce(minute + INTERVAL 1 MINUTE <= watermark, false) AS is_late
FROM valid_messages JOIN marks ON appended_at::DATE = batch_date

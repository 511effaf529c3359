WITH writes AS (
  SELECT output_dir, make_timestamp(epoch_us(modified_at)) AS last_write
  FROM sink_files
  WHERE last_write <= TIMESTAMP '2024-04-02'
), pauses AS (
  SELECT *, lead(last_write) OVER (PARTITION BY output_dir ORDER BY last_write) AS next_write
  FROM writes
)
SELECT app_name, last_write, next_write,
       date_diff('microsecond', last_write, coalesce(next_write, TIMESTAMP '2024-04-02')) / 60e6
         AS minutes
FROM pauses JOIN monitored_jobs USING (output_dir)
WHERE minutes > 10

SELECT app_name, count(modified_at) AS file_count,
       make_timestamp(epoch_us(max(modified_at))) AS last_write,
       date_diff('microsecond', last_write, TIMESTAMP '2024-04-02') / 60e6 AS age_minutes,
       CASE WHEN file_count = 0 THEN 'missing' WHEN age_minutes > 10 THEN 'stale' ELSE 'healthy' END
         AS status
FROM monitored_jobs AS job
LEFT JOIN sink_files AS written
  ON written.output_dir = job.output_dir AND modified_at <= TIMESTAMPTZ '2024-04-02 00:00:00+00'
GROUP BY app_name

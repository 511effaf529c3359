SELECT batch_date, count(*) AS file_rows, (count(*) + 99) // 100 AS requests,
       count(*) - least(greatest(count(*) - 100, 0), 100) AS pushed_rows
FROM (SELECT DISTINCT batch_date, minute, event_type FROM daily_batches WHERE NOT is_late)
GROUP BY batch_date

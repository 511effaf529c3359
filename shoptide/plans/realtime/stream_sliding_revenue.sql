SELECT minute - to_minutes(back) AS window_start, minute + to_minutes(5 - back) AS window_end,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM (SELECT *, unnest(range(5)) AS back FROM valid_messages)
GROUP BY ALL

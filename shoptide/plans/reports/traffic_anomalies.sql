WITH hours AS (
  SELECT range AS hour_start, unnest(['view', 'cart', 'purchase']) AS event_type
  FROM range(TIMESTAMP '2024-02-26', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)
), counted AS (
  SELECT hour_start, event_type, count(seq) AS event_count
  FROM hours
  LEFT JOIN (SELECT *, date_trunc('hour', event_ts) AS hour_start FROM valid_history)
    USING (hour_start, event_type)
  GROUP BY ALL
)
SELECT *,
       (median(event_count) OVER (PARTITION BY event_type, hour(hour_start) ORDER BY hour_start
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT AS baseline,
       CASE WHEN baseline < 5 THEN 'thin'
            WHEN event_count > 3 * baseline THEN 'spike'
            WHEN 3 * event_count < baseline THEN 'drop'
            ELSE 'normal' END AS status
FROM counted
QUALIFY hour_start >= TIMESTAMP '2024-03-04'

SELECT app_name, min(polled_at) AS started_at, ended_at, status, severity,
       (epoch_us(ended_at) - epoch_us(min(polled_at))) / 60e6 AS minutes
FROM (
  SELECT *, (SELECT min(later.polled_at) FROM health_checks later
             WHERE later.app_name = c.app_name AND later.polled_at > c.polled_at
               AND later.status <> c.status) AS ended_at
  FROM health_checks c
  WHERE status <> 'healthy'
)
GROUP BY app_name, ended_at, status, severity

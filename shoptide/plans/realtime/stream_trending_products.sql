WITH hourly AS (
  SELECT hour_start, product_id, count(*) AS views
  FROM valid_messages
  WHERE event_type = 'view' AND product_id IS NOT NULL
  GROUP BY ALL
)
SELECT this.hour_start,
       (row_number() OVER (PARTITION BY this.hour_start
                           ORDER BY this.views DESC, this.product_id))::INT AS view_rank,
       this.product_id, this.views, coalesce(earlier.views, 0) AS previous_views
FROM hourly AS this
LEFT JOIN hourly AS earlier
  ON earlier.product_id = this.product_id AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
QUALIFY view_rank <= 10

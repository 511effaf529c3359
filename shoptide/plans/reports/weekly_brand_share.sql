WITH weekly AS (
  SELECT date_trunc('week', event_date)::DATE AS week_start,
         coalesce(nullif(lower(trim(brand, ' ')), ''), '(none)') AS brand,
         count(*) AS purchases, sum(usable_price) AS revenue
  FROM valid_history
  WHERE event_type = 'purchase' AND usable_price IS NOT NULL
  GROUP BY ALL
)
SELECT this.*,
       100 * this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.week_start), 0)
         AS share_pct,
       coalesce(earlier.revenue, 0) AS previous_revenue
FROM weekly AS this
LEFT JOIN weekly AS earlier ON earlier.brand = this.brand
  AND earlier.week_start = this.week_start - 7

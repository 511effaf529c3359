WITH sold AS (
  SELECT category_id, product_id,
         count(*) FILTER (event_type = 'purchase') AS purchases,
         count(*) FILTER (event_type = 'view') AS views,
         coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue
  FROM valid_history
  WHERE category_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL
)
SELECT category_id,
       (row_number() OVER (PARTITION BY category_id
                           ORDER BY purchases DESC, views DESC, product_id))::INT AS sales_rank,
       product_id, purchases, views, revenue
FROM sold
WHERE purchases > 0
QUALIFY sales_rank <= 5

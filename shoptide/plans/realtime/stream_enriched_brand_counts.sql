WITH known AS (
  SELECT product_id, last(brand ORDER BY event_ts, seq) AS known_brand
  FROM valid_history
  WHERE brand IS NOT NULL
  GROUP BY product_id
)
SELECT hour_start, coalesce(live.brand, known_brand, '(none)') AS brand, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(known_brand) FILTER (live.brand IS NULL) AS filled_count
FROM valid_messages AS live LEFT JOIN known USING (product_id)
GROUP BY ALL

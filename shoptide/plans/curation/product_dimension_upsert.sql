SELECT product_id,
       last(category_id ORDER BY event_ts, category_id) FILTER (category_id IS NOT NULL)
         AS category_id,
       last(category_code ORDER BY event_ts, category_code) FILTER (category_code IS NOT NULL)
         AS category_code,
       last(brand ORDER BY event_ts, brand) FILTER (brand IS NOT NULL) AS brand,
       last(usable_price ORDER BY event_ts, usable_price) FILTER (usable_price IS NOT NULL)
         AS price,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen, bool_and(exported) AS is_new
FROM (SELECT *, false AS exported FROM valid_history
      UNION ALL BY NAME
      SELECT *, true AS exported FROM valid_csv_records)
WHERE product_id IS NOT NULL
GROUP BY product_id

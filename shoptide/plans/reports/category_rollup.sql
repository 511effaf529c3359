WITH levels AS (
  SELECT *, unnest(generate_series(0, least(3, coalesce(len(parts), 0)))) AS depth
  FROM (SELECT *, string_split(category_code, '.') AS parts FROM valid_history)
)
SELECT depth::INT AS depth, coalesce(array_to_string(parts[1:depth], '.'), '') AS category_path,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM levels
GROUP BY ALL

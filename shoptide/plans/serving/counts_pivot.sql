SELECT window_start,
       coalesce(sum(event_count) FILTER (event_type = 'cart'), 0)::BIGINT AS cart_count,
       coalesce(sum(event_count) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_count,
       coalesce(sum(event_count) FILTER (event_type = 'view'), 0)::BIGINT AS view_count,
       coalesce(sum(event_count) FILTER (event_type NOT IN ('cart', 'purchase', 'view')), 0)::BIGINT
         AS other_count
FROM current_lines
GROUP BY window_start

SELECT row_number() OVER (ORDER BY seq) - 1 AS row_offset, *
FROM shop_events
QUALIFY row_offset >= 2000

SELECT min(seq) AS seq, * EXCLUDE (seq), count(*) AS copies
FROM shop_events
GROUP BY ALL

WITH cleaned AS (
  SELECT *,
         [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL',
                                 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
                                 '1.#QNAN', '-1.#QNAN') THEN cell END FOR cell IN cells] AS kept
  FROM (SELECT *, [event_time, event_type, category_code, brand, user_session] AS cells
        FROM shop_events)
)
SELECT seq, kept[1] AS event_time, kept[2] AS event_type, product_id, category_id,
       kept[3] AS category_code, kept[4] AS brand, if(isnan(price), NULL, price) AS price, user_id,
       kept[5] AS user_session,
       (list_count(cells) - list_count(kept) + coalesce(isnan(price), false)::INT)::INT
         AS cells_nulled
FROM cleaned

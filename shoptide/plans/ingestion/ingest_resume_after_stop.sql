WITH numbered AS (
  SELECT seq, user_id, row_number() OVER (ORDER BY seq) AS place FROM shop_events
), runs AS (
  SELECT run_no, count(seq) AS sent, min(seq) AS first_seq, max(seq) AS last_seq,
         count(seq) - count(user_id) AS null_keys
  FROM (VALUES (1), (2), (3)) AS planned (run_no)
  LEFT JOIN numbered ON run_no = 1 + (place > 1000)::INT + (place > 4000)::INT
  GROUP BY run_no
)
SELECT run_no, (sum(sent) OVER (ORDER BY run_no) - sent)::BIGINT AS skip_rows, sent,
       (sum(sent) OVER (ORDER BY run_no))::BIGINT AS next_offset, first_seq, last_seq, null_keys
FROM runs

SELECT partition_id, msg_offset, appended_at,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN event_type IS NULL THEN 'no_type'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN readable_time(event_time) IS NULL THEN 'bad_time' END AS reason,
       coalesce(octet_length(msg_value), 0)::INT AS value_bytes
FROM decoded_messages
WHERE reason IS NOT NULL

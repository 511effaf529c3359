SELECT * EXCLUDE (appended_at, msg_value, doc) FROM decoded_messages

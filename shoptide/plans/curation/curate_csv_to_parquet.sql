SELECT file_name, line_no, event_ts, event_date, event_type, product_id, category_id, category_code,
       brand, price, user_id, user_session
FROM valid_csv_records

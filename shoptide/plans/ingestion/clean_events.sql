SELECT * EXCLUDE (event_date, usable_price) FROM valid_history

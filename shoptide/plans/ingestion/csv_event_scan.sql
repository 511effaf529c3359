SELECT * FROM csv_data_lines

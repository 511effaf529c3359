SELECT file_name,
       CASE WHEN rejected THEN 'too_many_cells'
            WHEN event_type IS NULL THEN 'no_type'
            WHEN readable_time(event_time) IS NULL THEN 'bad_time'
            ELSE 'curated' END AS outcome,
       count(*) AS line_count,
       min(line_no) AS first_line,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share_pct
FROM csv_data_lines
GROUP BY file_name, outcome

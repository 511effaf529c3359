SELECT *
FROM (SELECT *, row_number() OVER (ORDER BY line_no DESC) > count(*) OVER () // 10 AS in_base
      FROM kpi_changelog)
QUALIFY NOT in_base OR line_no = max(line_no) OVER (PARTITION BY in_base, window_start, event_type)

-- The valid history, in which the dates that the CSV exports deliver from 2024-03-30 are replaced.
WITH reloaded AS (
  SELECT 'csv' AS origin, * FROM valid_csv_records WHERE event_date >= DATE '2024-03-30'
)
SELECT * FROM reloaded
UNION ALL BY NAME
SELECT 'history' AS origin, * FROM valid_history ANTI JOIN reloaded USING (event_date)

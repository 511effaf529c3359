WITH visits AS (
  SELECT user_id, date_trunc('week', event_date)::DATE AS active_week,
         min(active_week) OVER (PARTITION BY user_id) AS cohort_week
  FROM valid_history
  WHERE user_id IS NOT NULL
), cohorts AS (
  SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY cohort_week
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, active_week, cohort_size

WITH cohorts AS (
    SELECT user_id, date_trunc('week', make_timestamp(min(registration) * 1000))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM app_logs
    WHERE user_id IS NOT NULL AND registration IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN $dated_events USING (user_id)
WHERE artist IS NOT NULL AND week_start >= cohort_week
GROUP BY 1, 2, 3

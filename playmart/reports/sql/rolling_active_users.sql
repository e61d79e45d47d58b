WITH seen AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM $dated_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM seen
)
SELECT activity_date, count(*) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(*) FILTER (first_day = activity_date) AS new_users, users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar LEFT JOIN seen ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date

WITH events AS (
    SELECT * EXCLUDE (known), bool_or(known) AS known
    FROM (SELECT *, true AS known FROM app_logs UNION ALL SELECT *, false FROM $load_log_files)
    GROUP BY ALL
)
SELECT make_timestamp(ts * 1000)::DATE AS play_date,
       count(*) FILTER (known) AS plays_before, count(DISTINCT user_id) FILTER (known) AS listeners_before,
       count(*) AS plays_after, count(DISTINCT user_id) AS listeners_after, NOT bool_and(known) AS rewritten
FROM events
WHERE artist IS NOT NULL AND ts IS NOT NULL
GROUP BY play_date

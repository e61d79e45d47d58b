SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time
FROM app_logs
WHERE artist IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL

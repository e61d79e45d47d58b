SELECT DISTINCT user_id, session_id, artist
FROM app_logs
WHERE artist IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL

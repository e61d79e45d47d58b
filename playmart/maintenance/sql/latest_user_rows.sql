SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender, level, ts AS last_ts
FROM app_logs
WHERE user_id IS NOT NULL AND ts IS NOT NULL
ORDER BY ts DESC, level DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST, gender DESC NULLS LAST

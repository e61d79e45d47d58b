SELECT level, count(*) AS user_count
FROM (SELECT DISTINCT user_id, level FROM app_logs WHERE user_id IS NOT NULL)
GROUP BY level
ORDER BY user_count DESC, level

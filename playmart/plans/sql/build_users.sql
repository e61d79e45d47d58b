SELECT user_id, first_name, last_name, gender, level FROM app_logs WHERE user_id IS NOT NULL GROUP BY ALL

SELECT user_id, session_id, (item + 1)::INT AS first_missing, (following - 1)::INT AS last_missing,
       following - item - 1 AS missing_count
FROM (
    SELECT user_id, session_id, item_in_session::BIGINT AS item,
           lead(item) OVER (PARTITION BY user_id, session_id ORDER BY item) AS following
    FROM app_logs
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
)
WHERE following > item + 1

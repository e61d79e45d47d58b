SELECT *, count(*) AS copies FROM app_logs WHERE session_id IS NULL OR item_in_session IS NULL GROUP BY ALL
UNION ALL BY NAME
SELECT * EXCLUDE (ts), min(ts) AS ts, count(*) AS copies
FROM app_logs
WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
GROUP BY ALL

WITH instants AS (
    SELECT user_id, ts, max(level) AS level
    FROM app_logs
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id, ts
), changes AS (
    SELECT * FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER timeline)::INT AS version_no, level, ts AS from_ts,
       lead(ts) OVER timeline AS to_ts, to_ts IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)

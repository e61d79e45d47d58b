WITH marked AS (
    SELECT user_id, ts, artist, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS opens
    FROM app_logs
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(artist) AS plays
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
GROUP BY user_id, visit

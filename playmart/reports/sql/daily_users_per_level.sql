WITH used AS (
    SELECT user_id, ts, day, level FROM $dated_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS snapshot_date FROM used
), holdings AS (
    SELECT snapshot_date, user_id, arg_max(level, (ts, level)) AS held,
           lag(held) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS held_before
    FROM calendar JOIN used ON day <= snapshot_date
    GROUP BY snapshot_date, user_id
)
SELECT snapshot_date, level, count(*) FILTER (held = level) AS user_count,
       count(*) FILTER (held = level AND held_before IS DISTINCT FROM level) AS gained,
       count(*) FILTER (held <> level AND held_before = level) AS lost
FROM holdings, (SELECT DISTINCT level FROM used)
GROUP BY snapshot_date, level

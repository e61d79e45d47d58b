WITH entered AS (
    SELECT user_id AS who, min(ts) AS entry, min(week_start) AS week_start, min(ts) + 14 * 86400000 AS deadline
    FROM $dated_events
    WHERE page = 'Plans' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id
), with_checkout AS (
    SELECT *, (SELECT min(ts) FROM app_logs
               WHERE user_id = who AND page = 'Checkout' AND ts BETWEEN entry AND deadline) AS checkout
    FROM entered
), with_upgrade AS (
    SELECT *, (SELECT min(ts) FROM app_logs
               WHERE user_id = who AND page = 'Upgrade' AND ts BETWEEN checkout AND deadline) AS upgrade
    FROM with_checkout
)
SELECT week_start, count(*) AS viewed, count(checkout) AS checked_out, count(upgrade) AS upgraded,
       avg(upgrade - entry) / 3600000 AS mean_hours
FROM with_upgrade
GROUP BY week_start

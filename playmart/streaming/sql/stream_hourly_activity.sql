SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(ts * 1000)) - to_minutes(back) AS window_start,
       count(*) AS events, count(artist) AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT user_id) FILTER (artist IS NOT NULL) AS listeners
FROM app_logs, range(0, 60, 15) AS offsets (back)
WHERE ts IS NOT NULL
GROUP BY window_start

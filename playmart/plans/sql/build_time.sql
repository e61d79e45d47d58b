SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
       month(start_time)::INT AS month, year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM (
    SELECT DISTINCT make_timestamp(ts // 1000 * 1000000) AS start_time
    FROM app_logs
    WHERE artist IS NOT NULL AND ts IS NOT NULL
)

SELECT weekday::INT AS weekday, hour::INT AS hour, count(start_time) AS play_count,
       count(*) FILTER (level = 'paid') AS paid_count, count(DISTINCT user_id) AS listeners,
       count(start_time) / nullif(sum(count(start_time)) OVER (PARTITION BY weekday), 0) AS share_of_day
FROM (SELECT * FROM range(7) AS days (weekday), range(24) AS hours (hour))
LEFT JOIN $build_songplays ON dayofweek(start_time) = weekday AND hour(start_time) = hour
GROUP BY weekday, hour

SELECT ['day', 'month', 'year', 'all'][1 + grouping(year) + grouping(month) + grouping(day)] AS grain,
       year, month, day, grouping(level) = 1 AS all_levels, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(length) FILTER (length > 0), 0) AS track_seconds
FROM (
    SELECT year(event.day)::INT AS year, month(event.day)::INT AS month, day(event.day)::INT AS day,
           level, user_id, length
    FROM $dated_events AS event
    WHERE artist IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ROLLUP (year, month, day), ROLLUP (level)
HAVING count(*) > 0

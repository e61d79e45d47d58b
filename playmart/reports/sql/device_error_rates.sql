SELECT week_start, coalesce(nullif(regexp_extract(user_agent, '\(([^;)]*)', 1), ''), 'unknown') AS device,
       count(*) AS events, count(artist) AS plays, count(DISTINCT user_id) AS users,
       count(*) FILTER (status >= 400) AS errors, errors / nullif(count(status), 0) AS error_rate
FROM $dated_events
WHERE ts IS NOT NULL
GROUP BY week_start, device

SELECT file_path, loaded, rejected, count(artist) AS plays, count(DISTINCT user_id) AS users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT file_path, count(*) - count(reason) AS loaded, count(reason) AS rejected FROM $checked_logs GROUP BY 1)
LEFT JOIN $loadable_log_lines USING (file_path)
GROUP BY file_path, loaded, rejected

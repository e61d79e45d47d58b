WITH delivered AS $loadable_log_lines, all_logs AS (
    SELECT * FROM app_logs UNION ALL SELECT * EXCLUDE (file_path) FROM delivered
), kept_logs AS (
    SELECT * FROM app_logs
    UNION ALL SELECT * EXCLUDE (file_path) FROM delivered WHERE NOT starts_with(file_path, 'log_data/2020/03/')
)
SELECT table_name, before.row_count AS rows_before, before.row_count - after.row_count AS rows_removed,
       after.row_count AS rows_after, before.user_count - after.user_count AS users_removed
FROM $event_table_sizes(app_logs=all_logs) AS before
JOIN $event_table_sizes(app_logs=kept_logs) AS after USING (table_name)

SELECT 'staging_logs' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count FROM app_logs
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM $build_users
UNION ALL SELECT 'time', count(*), NULL FROM $build_time
UNION ALL SELECT 'songplays', count(*), count(DISTINCT user_id) FROM $build_songplays

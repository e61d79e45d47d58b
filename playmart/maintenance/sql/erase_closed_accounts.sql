WITH stored_rows AS (
    SELECT 'staging_logs' AS table_name, user_id FROM app_logs
    UNION ALL SELECT 'users', user_id FROM $build_users
    UNION ALL SELECT 'songplays', user_id FROM $build_songplays
), marked AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM app_logs WHERE page = 'Close Account'), false) AS closed
    FROM stored_rows
)
SELECT table_name, count(closed) AS rows_before, count(*) FILTER (closed) AS rows_deleted,
       count(DISTINCT user_id) FILTER (closed) AS users_deleted, count(*) FILTER (NOT closed) AS rows_after
FROM (VALUES ('staging_logs'), ('users'), ('songplays')) AS names (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name

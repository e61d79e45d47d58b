WITH logs AS (
    SELECT * FROM app_logs UNION ALL SELECT * FROM $load_log_files
), all_records AS (
    SELECT * FROM song_catalog UNION ALL SELECT * FROM $load_song_files
), versions AS (
    SELECT *, false AS is_new FROM $build_songplays
    UNION ALL SELECT *, true FROM $build_songplays(app_logs=logs, song_catalog=all_records)
), counted AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM versions
    GROUP BY ALL
)
SELECT *, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM counted
WHERE old_rows <> new_rows

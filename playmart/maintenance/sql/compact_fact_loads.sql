-- Without songplay_id and file_no, whose values are not fixed.
WITH logs AS (SELECT * FROM app_logs UNION ALL SELECT * FROM $load_log_files)
SELECT * FROM $build_songplays(app_logs=logs)

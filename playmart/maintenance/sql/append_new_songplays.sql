-- Without songplay_id, whose values are not fixed.
WITH unseen AS (SELECT * FROM $load_log_files EXCEPT SELECT * FROM app_logs)
SELECT load_no, start_time, user_id, session_id, song_id, artist_id
FROM (SELECT 1 AS load_no, * FROM $build_songplays UNION ALL SELECT 2, * FROM $build_songplays(app_logs=unseen))

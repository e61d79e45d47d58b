-- Without songplay_id, whose values are not fixed.
WITH new_logs AS (
    SELECT * FROM $load_log_files EXCEPT SELECT * FROM app_logs
), all_records AS (
    SELECT * FROM song_catalog UNION ALL (SELECT * FROM $load_song_files EXCEPT SELECT * FROM song_catalog)
), matched_before AS (
    SELECT * FROM app_logs SEMI JOIN song_catalog ON title = song AND artist_name = artist
), looked_up_now AS (
    SELECT * FROM app_logs ANTI JOIN song_catalog ON title = song AND artist_name = artist
    UNION ALL SELECT * FROM new_logs
), closed AS (
    SELECT user_id FROM (SELECT * FROM app_logs UNION ALL SELECT * FROM new_logs) WHERE page = 'Close Account'
)
SELECT * FROM (
    $build_songplays(app_logs=matched_before)
    UNION ALL $build_songplays(app_logs=looked_up_now, song_catalog=all_records)
) ANTI JOIN closed USING (user_id)

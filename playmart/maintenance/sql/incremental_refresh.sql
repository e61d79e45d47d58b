WITH new_logs AS (
    SELECT * FROM $load_log_files EXCEPT SELECT * FROM app_logs
), new_records AS (
    SELECT * FROM $load_song_files EXCEPT SELECT * FROM song_catalog
), all_records AS (
    SELECT * FROM song_catalog UNION ALL SELECT * FROM new_records
)
SELECT 'staging_songs' AS table_name, count(*) AS rows_added FROM new_records
UNION ALL SELECT 'staging_logs', count(*) FROM new_logs
UNION ALL SELECT 'users', count(*) FROM ($build_users(app_logs=new_logs) EXCEPT $build_users)
UNION ALL SELECT 'songs', count(*) FROM ($build_songs(song_catalog=new_records) EXCEPT $build_songs)
UNION ALL SELECT 'artists', count(*) FROM ($build_artists(song_catalog=new_records) EXCEPT $build_artists)
UNION ALL SELECT 'time', count(*) FROM ($build_time(app_logs=new_logs) EXCEPT $build_time)
UNION ALL SELECT 'songplays', count(*) FROM $build_songplays(app_logs=new_logs, song_catalog=all_records)

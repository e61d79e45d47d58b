WITH logs AS $load_log_files, records AS $load_song_files
SELECT 'staging_songs' AS table_name, count(*) AS row_count, NULL::BIGINT AS key_count FROM records
UNION ALL SELECT 'staging_logs', count(*), NULL FROM logs
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM $build_users(app_logs=logs)
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM $build_songs(song_catalog=records)
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM $build_artists(song_catalog=records)
UNION ALL SELECT 'time', count(*), count(*) FROM $build_time(app_logs=logs)
UNION ALL SELECT 'songplays', count(*), count(*) FROM $build_songplays(app_logs=logs, song_catalog=records)

SELECT 'staging_songs' AS table_name, count(*) AS row_count, NULL::VARCHAR AS primary_key, NULL::VARCHAR AS sort_key,
       NULL::BIGINT AS key_count
FROM song_catalog
UNION ALL SELECT 'staging_logs', count(*), NULL, NULL, NULL FROM app_logs
UNION ALL SELECT 'users', count(*), 'user_id', 'user_id', count(DISTINCT user_id) FROM $build_users
UNION ALL SELECT 'songs', count(*), 'song_id', 'song_id', count(DISTINCT song_id) FROM $build_songs
UNION ALL SELECT 'artists', count(*), 'artist_id', 'artist_id', count(DISTINCT artist_id) FROM $build_artists
UNION ALL SELECT 'time', count(*), 'start_time', 'start_time', count(*) FROM $build_time
UNION ALL SELECT 'songplays', count(*), 'songplay_id', 'start_time', count(*) FROM $build_songplays

SELECT 'users' AS table_name, user_id::VARCHAR AS key_value, to_json(entry)::VARCHAR AS content
FROM $build_users AS entry
UNION ALL SELECT 'songs', song_id, to_json(entry)::VARCHAR FROM $build_songs AS entry
UNION ALL SELECT 'artists', artist_id, to_json(entry)::VARCHAR FROM $build_artists AS entry
UNION ALL SELECT 'time', start_time::VARCHAR, to_json(entry)::VARCHAR FROM $build_time AS entry

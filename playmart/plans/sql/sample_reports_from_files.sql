WITH logs AS $load_log_files, records AS $load_song_files, lines AS (
    SELECT 'top_songs' AS report, song_title AS label, artist_name, play_count AS total
    FROM $top_played_songs(app_logs=logs, song_catalog=records)
    UNION ALL SELECT 'user_levels', level, NULL, user_count FROM $users_per_level(app_logs=logs)
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY total DESC, label, artist_name)::INT AS position,
       label, artist_name, total
FROM lines

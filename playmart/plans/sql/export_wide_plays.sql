SELECT start_time, hour(start_time)::INT AS hour, dayofweek(start_time)::INT AS weekday, user_id, session_id, level,
       first_name, last_name, gender, song_id, title, year AS release_year, artist_id, artist_name, artist_location
FROM $build_songplays
LEFT JOIN (SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender FROM app_logs ORDER BY ALL)
    USING (user_id)
LEFT JOIN (SELECT DISTINCT ON (song_id) song_id, title, year FROM song_catalog ORDER BY ALL) USING (song_id)
LEFT JOIN (SELECT DISTINCT ON (artist_id) artist_id, artist_name, artist_location FROM song_catalog ORDER BY ALL)
    USING (artist_id)

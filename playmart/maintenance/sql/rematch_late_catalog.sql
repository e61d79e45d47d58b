SELECT start_time, user_id, session_id, artist, song, song_id, artist_id
FROM (SELECT * FROM $complete_plays ANTI JOIN song_catalog ON title = song AND artist_name = artist)
JOIN $load_song_files ON title = song AND artist_name = artist

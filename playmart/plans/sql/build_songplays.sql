-- Without songplay_id, whose values are not fixed.
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM $complete_plays LEFT JOIN song_catalog ON title = song AND artist_name = artist

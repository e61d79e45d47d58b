SELECT * FROM $song_play_counts ORDER BY play_count DESC, song_title, artist_name LIMIT 10

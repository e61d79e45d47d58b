SELECT title AS song_title, name AS artist_name, count(*) AS play_count
FROM $build_songplays
JOIN (SELECT song_id, title FROM $build_songs) USING (song_id)
JOIN (SELECT artist_id, name FROM $build_artists) USING (artist_id)
GROUP BY ALL

SELECT song_title, artist_name, play_count AS reported_count, coalesce(plays, 0) AS logged_count,
       reported_count - logged_count AS excess
FROM $song_play_counts
LEFT JOIN (SELECT artist, song, count(*) AS plays FROM $complete_plays GROUP BY ALL)
    ON song = song_title AND artist = artist_name
WHERE play_count > coalesce(plays, 0)

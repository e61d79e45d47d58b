SELECT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL

SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
FROM song_catalog
WHERE song_id IS NOT NULL
ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST, artist_id DESC NULLS LAST

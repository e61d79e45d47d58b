SELECT (floor(artist_latitude / 5) * 5)::INT AS cell_latitude, (floor(artist_longitude / 5) * 5)::INT AS cell_longitude,
       count(DISTINCT artist_id) AS artists, count(DISTINCT event) AS plays, count(DISTINCT user_id) AS listeners
FROM song_catalog
LEFT JOIN (SELECT *, row_number() OVER () AS event FROM app_logs) ON title = song AND artist_name = artist
WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
GROUP BY 1, 2

SELECT day AS play_date, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, artist, song)::INT AS position,
       artist, song, count(*) AS plays
FROM $dated_events
WHERE artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL
GROUP BY day, artist, song
QUALIFY position <= 10

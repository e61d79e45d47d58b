SELECT try_cast(texts[1] AS INTEGER) AS num_songs, texts[2] AS artist_id,
       try_cast(texts[3] AS DOUBLE) AS artist_latitude, try_cast(texts[4] AS DOUBLE) AS artist_longitude,
       texts[5] AS artist_location, texts[6] AS artist_name, texts[7] AS song_id, texts[8] AS title,
       try_cast(texts[9] AS DOUBLE) AS duration, try_cast(texts[10] AS INTEGER) AS year
FROM $checked_songs
WHERE reason IS NULL

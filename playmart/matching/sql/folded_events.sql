SELECT *, trim(regexp_replace(lower(artist), ' +', ' ', 'g'), ' ') AS folded_artist,
       trim(regexp_replace(lower(song), ' +', ' ', 'g'), ' ') AS folded_song
FROM app_logs

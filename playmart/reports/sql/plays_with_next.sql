SELECT artist, song, lead(ts) OVER session - ts AS gap,
       lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song
FROM (
    SELECT DISTINCT user_id, session_id, ts, item_in_session, artist, song
    FROM $complete_plays WHERE session_id IS NOT NULL
)
WINDOW session AS (PARTITION BY user_id, session_id ORDER BY ts, item_in_session, artist, song)

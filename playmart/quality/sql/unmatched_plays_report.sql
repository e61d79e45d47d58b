WITH listed AS $folded_catalog, missed AS (
    SELECT artist, song, folded_artist, folded_song, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM $folded_events ANTI JOIN song_catalog ON title = song AND artist_name = artist
    WHERE artist IS NOT NULL
    GROUP BY ALL
)
SELECT artist, song, plays, listeners, CASE
    WHEN coalesce(song, '') = '' THEN 'no_title'
    WHEN EXISTS (FROM listed WHERE folded_name = folded_artist AND folded_title = folded_song) THEN 'spelling'
    WHEN EXISTS (FROM listed WHERE folded_name = folded_artist) THEN 'unknown_song'
    ELSE 'unknown_artist' END AS cause
FROM missed

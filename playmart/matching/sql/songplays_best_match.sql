WITH plays AS $complete_plays
SELECT ts, user_id, session_id, artist, song, song_id, artist_id,
       CASE WHEN song_id IS NULL THEN 'none' WHEN title = song AND artist_name = artist THEN 'exact'
            ELSE 'folded' END AS match_kind
FROM (SELECT *, row_number() OVER () AS play FROM $folded_events(app_logs=plays))
LEFT JOIN $folded_catalog ON folded_name = folded_artist AND folded_title = folded_song AND song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY play ORDER BY match_kind, abs(duration - length), song_id, artist_id) = 1

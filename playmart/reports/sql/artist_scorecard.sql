WITH plays AS (
    SELECT artist_id, user_id, level, ts, count(DISTINCT day) OVER (PARTITION BY artist_id, user_id) AS days
    FROM $dated_events
    JOIN (SELECT DISTINCT artist_id, title, artist_name FROM song_catalog) ON title = song AND artist_name = artist
)
SELECT artist_id, songs, count(days) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT user_id) FILTER (days > 1) AS returning_listeners,
       max(ts) AS last_ts
FROM (SELECT artist_id, count(DISTINCT song_id) AS songs FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY ALL)
LEFT JOIN plays USING (artist_id)
GROUP BY artist_id, songs

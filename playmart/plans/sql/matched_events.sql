SELECT app_logs.*, coalesce(matches, 0) AS matches
FROM app_logs
LEFT JOIN (SELECT title, artist_name, count(*) AS matches FROM song_catalog GROUP BY ALL)
    ON title = song AND artist_name = artist

WITH decades AS (
    SELECT song_id, min(year) FILTER (year > 0) // 10 * 10 AS decade
    FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id
), played AS (
    SELECT song_id, count(artist) AS heard
    FROM (SELECT DISTINCT song_id, title, artist_name FROM song_catalog)
    LEFT JOIN app_logs ON title = song AND artist_name = artist
    GROUP BY song_id
), ordered AS (
    SELECT decade, heard, sum(heard) OVER (PARTITION BY decade) AS total,
           sum(heard) OVER (PARTITION BY decade ORDER BY heard DESC, song_id) - heard AS ahead
    FROM decades JOIN played USING (song_id)
)
SELECT decade, count(*) AS songs, count(*) FILTER (heard > 0) AS played_songs, sum(heard)::BIGINT AS plays,
       count(*) FILTER (ahead * 100 < total * 80) AS songs_for_80_percent
FROM ordered
GROUP BY decade

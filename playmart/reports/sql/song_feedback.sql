WITH votes AS (
    SELECT DISTINCT user_id, session_id, ts AS vote_ts, page AS vote
    FROM app_logs
    WHERE artist IS NULL AND page IN ('Like', 'Dislike')
), attributed AS (
    SELECT user_id, vote, artist, song
    FROM votes JOIN app_logs USING (user_id, session_id)
    WHERE artist IS NOT NULL AND ts <= vote_ts
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, vote_ts, vote ORDER BY ts DESC, artist, song) = 1
)
SELECT artist, song, count(*) FILTER (vote = 'Like') AS likes, count(*) FILTER (vote = 'Dislike') AS dislikes,
       count(DISTINCT user_id) AS voters
FROM attributed
GROUP BY artist, song

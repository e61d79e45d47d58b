WITH heard AS (
    SELECT * FROM $dated_events WHERE artist IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
), totals AS (
    SELECT user_id, count(*) AS plays, count(DISTINCT artist) AS artists, count(DISTINCT day)::INT AS active_days
    FROM heard GROUP BY user_id
), streaks AS (
    SELECT DISTINCT ON (user_id) user_id, count(DISTINCT day)::INT AS longest_streak, min(day) AS streak_start
    FROM (SELECT *, day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INT AS run FROM heard)
    GROUP BY user_id, run
    ORDER BY longest_streak DESC, streak_start
), favourites AS (
    SELECT DISTINCT ON (user_id) user_id, artist AS top_artist, count(*) AS top_artist_plays
    FROM heard GROUP BY user_id, artist ORDER BY top_artist_plays DESC, artist
)
SELECT *, (rank() OVER (ORDER BY plays) - 1) / count(*) OVER () AS percentile
FROM totals JOIN streaks USING (user_id) JOIN favourites USING (user_id)

WITH RECURSIVE members AS (
    SELECT *, count(DISTINCT (user_id, session_id)) OVER () AS baskets FROM $session_artists
), holders (user_id, session_id, artists, baskets) AS (
    SELECT user_id, session_id, [artist], baskets FROM members QUALIFY count(*) OVER (PARTITION BY artist) >= 15
    UNION ALL
    SELECT user_id, session_id, list_append(artists, artist), members.baskets
    FROM holders JOIN members USING (user_id, session_id)
    WHERE artist > artists[-1]
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= greatest(15, members.baskets / 10000)
)
SELECT artists, len(artists)::INT AS set_size, count(*) AS sessions, count(*) / baskets AS support
FROM holders
WHERE len(artists) > 1
GROUP BY artists, baskets

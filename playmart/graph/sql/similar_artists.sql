WITH members AS (SELECT *, count(*) OVER (PARTITION BY artist) AS sessions FROM $session_artists), pairs AS (
    SELECT one.artist, other.artist AS other_artist, one.sessions * other.sessions AS product, count(*) AS shared
    FROM members AS one JOIN members AS other USING (user_id, session_id)
    WHERE one.artist <> other.artist
    GROUP BY ALL
)
SELECT artist,
       row_number() OVER (PARTITION BY artist ORDER BY shared * shared / product DESC, other_artist)::INT AS position,
       other_artist, shared AS shared_sessions, shared / sqrt(product) AS similarity
FROM pairs
WHERE shared >= 2
QUALIFY position <= 5

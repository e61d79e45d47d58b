WITH RECURSIVE steps AS $plays_with_next, edges AS (
    SELECT artist, next_artist, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM steps WHERE artist <> next_artist GROUP BY artist, next_artist
), ranks (step, artist, score) AS (
    SELECT 0, artist, 1 / count(*) OVER () FROM (SELECT DISTINCT artist FROM steps)
    UNION ALL
    SELECT step + 1, target, 0.15 / count(*) OVER () + 0.85 * (sum(passed) + sum(sum(idle)) OVER () / count(*) OVER ())
    FROM (
        SELECT step, unnest([ranks.artist, next_artist]) AS target, unnest([0, score * share]) AS passed,
               unnest([if(share IS NULL, score, 0), 0]) AS idle
        FROM ranks LEFT JOIN edges USING (artist)
        WHERE step < 20
    )
    WHERE target IS NOT NULL
    GROUP BY step, target
)
SELECT artist, score, (SELECT coalesce(sum(weight), 0) FROM edges WHERE next_artist = ranks.artist)::BIGINT AS in_weight
FROM ranks
WHERE step = 20

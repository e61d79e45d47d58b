WITH ranked AS (
    SELECT week_start, artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, artist, song) AS place
    FROM $dated_events
    WHERE artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL
    GROUP BY week_start, artist, song
)
SELECT week_start, place::INT AS position, artist, song, plays, listeners, previous_position,
       count(*) OVER (PARTITION BY artist, song ORDER BY week_start)::INT AS weeks_on_chart
FROM ranked
LEFT JOIN (SELECT week_start + 7 AS week_start, artist, song, place AS previous_position FROM ranked)
    USING (week_start, artist, song)
WHERE place <= 20

SELECT location, row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist)::INT AS position,
       artist, listeners, plays,
       plays / sum(plays) OVER (PARTITION BY location)
           / (sum(plays) OVER (PARTITION BY artist) / sum(plays) OVER ()) AS lift
FROM (
    SELECT location, artist, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM app_logs
    WHERE artist IS NOT NULL AND location IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 3

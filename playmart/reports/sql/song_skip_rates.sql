SELECT artist, song, count(*) AS plays, count(gap) AS measured, count(*) FILTER (gap < 30000) AS skips,
       skips / nullif(measured, 0) AS skip_rate, median(gap)::DOUBLE AS median_gap_ms
FROM $plays_with_next
GROUP BY artist, song

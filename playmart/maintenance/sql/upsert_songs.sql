WITH arrivals AS $load_song_files, kept AS $greatest_song_rows, delivered AS $greatest_song_rows(song_catalog=arrivals),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM kept)
SELECT *, if(song_id IN (SELECT song_id FROM kept), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM kept WHERE song_id NOT IN (SELECT song_id FROM changed)

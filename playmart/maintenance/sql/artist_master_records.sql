WITH names AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
    FROM song_catalog WHERE artist_name <> '' GROUP BY 1, 2 ORDER BY count(*) DESC, 2
), locations AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location
    FROM song_catalog WHERE artist_location <> '' GROUP BY 1, 2 ORDER BY count(*) DESC, 2
), homes AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY 1, 2, 3
    ORDER BY count(*) DESC, 2, 3
), counts AS (
    SELECT artist_id, count(*) AS records, count(DISTINCT nullif(artist_name, '')) AS name_variants
    FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
)
SELECT artist_id, name, location, latitude, longitude, records, name_variants
FROM counts LEFT JOIN names USING (artist_id) LEFT JOIN locations USING (artist_id) LEFT JOIN homes USING (artist_id)

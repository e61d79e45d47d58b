WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, folded_name FROM $folded_catalog WHERE artist_id IS NOT NULL
), links AS (
    SELECT one.artist_id AS near, other.artist_id AS far
    FROM names AS one JOIN names AS other USING (folded_name)
    WHERE folded_name <> ''
), reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM names
    UNION SELECT artist_id, far FROM reach JOIN links ON near = reached
)
SELECT artist_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY artist_id

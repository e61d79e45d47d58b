WITH sources AS (
    SELECT 'staging_logs' AS table_name, count(*) AS n, count(DISTINCT app_logs) AS d FROM app_logs
    UNION ALL SELECT 'staging_songs', count(*), count(DISTINCT song_catalog) FROM song_catalog
    UNION ALL SELECT 'users', count(*), count(*) FROM $build_users
)
SELECT table_name, step, n * inserts AS row_count, d * least(inserts, 1) AS distinct_rows
FROM sources, (VALUES (1, 0), (2, 1), (3, 1), (4, 2), (5, 0)) AS steps (step, inserts)

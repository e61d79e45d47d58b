WITH logs AS $load_log_files, records AS $load_song_files, dimension_rows AS (
    SELECT *, true AS stored FROM $all_dimension_rows
    UNION ALL SELECT *, false FROM $all_dimension_rows(app_logs=logs, song_catalog=records)
)
SELECT table_name, count(*) FILTER (stored) AS rows_before, count(DISTINCT content) - rows_before AS rows_added,
       count(DISTINCT content) AS rows_after,
       count(DISTINCT key_value) - count(DISTINCT key_value) FILTER (stored) AS new_keys
FROM (VALUES ('users'), ('songs'), ('artists'), ('time')) AS names (table_name)
LEFT JOIN dimension_rows USING (table_name)
GROUP BY table_name

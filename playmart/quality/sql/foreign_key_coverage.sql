WITH delivered AS $load_log_files, fact_keys AS (
    SELECT unnest(['users', 'songs', 'artists', 'time']) AS table_name, true AS is_row,
           unnest([user_id::VARCHAR, song_id, artist_id, start_time::VARCHAR]) AS key_value
    FROM $build_songplays(app_logs=delivered)
), partners AS (
    SELECT table_name, key_value, count(*) AS matches FROM $all_dimension_rows GROUP BY ALL
)
SELECT table_name, count(is_row) AS fact_rows, count(is_row) - count(key_value) AS null_keys,
       count(key_value) - count(matches) AS orphan_rows,
       count(DISTINCT key_value) FILTER (matches IS NULL) AS orphan_keys,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM (VALUES ('users'), ('songs'), ('artists'), ('time')) AS names (table_name)
LEFT JOIN fact_keys USING (table_name)
LEFT JOIN partners USING (table_name, key_value)
GROUP BY table_name

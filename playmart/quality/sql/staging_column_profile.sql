WITH cells AS (
    SELECT 'app_logs' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM app_logs) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'song_catalog', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'app_logs' AS table_name, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE app_logs)
    UNION ALL SELECT 'song_catalog', column_name, column_type = 'VARCHAR' FROM (DESCRIBE song_catalog)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(text) AS null_count,
       count(DISTINCT if(text = '-0.0' AND NOT is_text, '0.0', text)) AS distinct_count,
       if(is_text, count(*) FILTER (text = ''), NULL) AS empty_count,
       (max(strlen(text)) FILTER (is_text))::INT AS max_bytes,
       min(try_cast(text AS DOUBLE)) FILTER (NOT is_text) AS min_value,
       max(try_cast(text AS DOUBLE)) FILTER (NOT is_text) AS max_value
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text

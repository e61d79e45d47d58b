SELECT source, file_path, line_no, column_name, reason
FROM (
    SELECT 'log_lines' AS source, * FROM $checked_logs
    UNION ALL SELECT 'mobile_log_lines', * FROM $checked_logs(log_lines=mobile_log_lines, log_paths=mobile_paths)
    UNION ALL SELECT 'song_files', * FROM $checked_songs
)
WHERE reason IS NOT NULL

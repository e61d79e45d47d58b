WITH log_layout AS (
    SELECT position, column_name AS name, column_type AS kind,
           regexp_replace(body ->> ('/jsonpaths/' || (position - 1)), '\[[''"](.*?)[''"]\]', '."\1"', 'g') AS path
    FROM (SELECT row_number() OVER () AS position, * FROM (DESCRIBE main.app_logs)), path_files
    WHERE file_path = 'log_paths.json'
)
SELECT * FROM $checked_records(raw_text=log_lines, layout=log_layout)

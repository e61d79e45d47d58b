WITH song_layout AS (
    SELECT row_number() OVER () AS position, column_name AS name, column_type AS kind, '/' || column_name AS path
    FROM (DESCRIBE main.song_catalog)
), song_text AS (
    SELECT file_path, 1::BIGINT AS line_no, body FROM song_files
)
SELECT * FROM $checked_records(raw_text=song_text, layout=song_layout)

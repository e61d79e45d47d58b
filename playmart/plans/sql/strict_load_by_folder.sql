SELECT regexp_replace(file_path, '/?[^/]*\z', '') AS folder, count(DISTINCT file_path) AS files,
       count(checked.line_no) AS records, count(reason) AS bad_records, count(reason) = 0 AS accepted,
       min(file_path) FILTER (reason IS NOT NULL) AS first_bad_file,
       first(line_no ORDER BY file_path, line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(count(reason) = 0, count(checked.line_no), 0) AS loaded_rows
FROM log_lines LEFT JOIN $checked_logs AS checked USING (file_path, line_no)
GROUP BY folder

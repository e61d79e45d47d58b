SELECT * EXCLUDE (file_path) FROM $loadable_log_lines

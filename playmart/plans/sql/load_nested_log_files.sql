SELECT * FROM $load_log_files(log_lines=mobile_log_lines, log_paths=mobile_paths)

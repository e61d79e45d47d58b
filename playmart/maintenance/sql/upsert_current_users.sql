WITH both_inputs AS (SELECT * FROM app_logs UNION ALL SELECT * FROM $load_log_files)
SELECT later.*, CASE
    WHEN earlier.user_id IS NULL THEN 'inserted'
    WHEN [later.first_name, later.last_name, later.gender, later.level]
        IS DISTINCT FROM [earlier.first_name, earlier.last_name, earlier.gender, earlier.level] THEN 'updated'
    ELSE 'unchanged' END AS action
FROM $latest_user_rows(app_logs=both_inputs) AS later
LEFT JOIN $latest_user_rows AS earlier ON earlier.user_id = later.user_id

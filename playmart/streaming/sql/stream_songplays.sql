-- Without songplay_id, whose values are not fixed.
WITH events AS (SELECT DISTINCT * FROM app_logs) SELECT * FROM $build_songplays(app_logs=events)

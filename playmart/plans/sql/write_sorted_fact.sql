-- Without first_file and last_file, whose values are not fixed.
SELECT start_time::DATE AS play_date, count(*) AS fact_rows, min(start_time) AS first_time, max(start_time) AS last_time
FROM $build_songplays
GROUP BY play_date

SELECT *, (SELECT count(*) FROM $latest_user_rows WHERE level IS NOT DISTINCT FROM ever.level) AS current_count
FROM $users_per_level AS ever

SELECT coalesce(strftime(make_timestamp(ts * 1000), '%Y-%m'), 'unknown') AS batch, count(*) AS plays,
       count(*) - count(ts) AS null_times, count(*) - count(user_id) AS null_users,
       null_times + null_users = 0 AS accepted, if(accepted, sum(greatest(matches, 1)), 0)::BIGINT AS fact_rows
FROM $matched_events
WHERE artist IS NOT NULL
GROUP BY batch

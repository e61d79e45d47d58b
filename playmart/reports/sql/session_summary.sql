SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(artist) AS plays,
       count(DISTINCT artist) AS artists,
       coalesce(sum(length) FILTER (artist IS NOT NULL AND length > 0), 0) AS track_seconds,
       list(page ORDER BY ts, item_in_session, page)[1] AS entry_page,
       list(page ORDER BY ts, item_in_session, page)[-1] AS exit_page
FROM (SELECT DISTINCT * FROM app_logs WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY user_id, session_id

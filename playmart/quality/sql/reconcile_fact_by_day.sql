SELECT make_timestamp(ts // 1000 * 1000000)::DATE AS event_date, count(*) AS events, count(artist) AS plays,
       count(artist) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (accepted AND matches = 0) AS unmatched,
       count(*) FILTER (accepted AND matches > 1) AS ambiguous,
       sum(if(accepted AND matches > 1, matches - 1, 0))::BIGINT AS extra_rows,
       sum(if(accepted, greatest(matches, 1), 0))::BIGINT AS fact_rows
FROM (SELECT *, artist IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AS accepted FROM $matched_events)
GROUP BY event_date

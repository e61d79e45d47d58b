WITH spans AS (
    SELECT user_id, session_id, min(ts) AS opens, max(ts) AS closes, min(location) AS place
    FROM $complete_plays
    WHERE session_id IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT one.*, least(one.closes, other.closes) - greatest(one.opens, other.opens) AS shared
    FROM spans AS one JOIN spans AS other ON one.user_id = other.user_id AND one.place <> other.place
)
SELECT user_id, count(*) // 2 AS conflicts, count(DISTINCT session_id) AS sessions, count(DISTINCT place) AS places,
       (sum(shared) // 2)::BIGINT AS overlap_ms
FROM pairs
WHERE shared > 0
GROUP BY user_id

WITH pieces AS (
    SELECT day, greatest(start_ts, day * 86400000) AS opens, end_ts
    FROM (
        SELECT *, unnest(generate_series(floor(start_ts / 86400000)::BIGINT, floor(end_ts / 86400000)::BIGINT)) AS day
        FROM $session_summary
    )
), moments AS (
    SELECT day, moment, count(*) AS sessions, count(*) FILTER (moment BETWEEN opens AND end_ts) AS open_now
    FROM (SELECT DISTINCT day, opens AS moment FROM pieces) JOIN pieces USING (day)
    GROUP BY day, moment
)
SELECT DATE '1970-01-01' + day::INT AS activity_date, sessions, open_now AS peak, moment AS peak_ts
FROM moments
QUALIFY row_number() OVER (PARTITION BY day ORDER BY open_now DESC, moment) = 1

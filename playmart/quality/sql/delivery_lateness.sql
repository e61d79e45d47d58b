WITH arrivals AS (
    SELECT try_strptime(array_to_string(string_split(file_path, '/')[-4:-2], '-'), '%Y-%m-%d')::DATE AS arrival_date,
           (arrival_date - make_timestamp(ts * 1000)::DATE)::INT AS days_late
    FROM $loadable_log_lines
), counts AS (
    SELECT *, count(*) AS events FROM arrivals GROUP BY ALL
)
SELECT *, (SELECT sum(events) FILTER (days_late <= own.days_late) / sum(events)
           FROM counts WHERE arrival_date = own.arrival_date AND days_late IS NOT NULL) AS share_within
FROM counts AS own

SELECT *, make_timestamp(ts * 1000)::DATE AS day, date_trunc('week', make_timestamp(ts * 1000))::DATE AS week_start
FROM app_logs

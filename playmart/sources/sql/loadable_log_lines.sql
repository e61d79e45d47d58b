SELECT file_path, texts[1] AS artist, texts[2] AS auth, texts[3] AS first_name, texts[4] AS gender,
       try_cast(texts[5] AS INTEGER) AS item_in_session, texts[6] AS last_name,
       try_cast(texts[7] AS DOUBLE) AS length, texts[8] AS level, texts[9] AS location, texts[10] AS method,
       texts[11] AS page, try_cast(texts[12] AS BIGINT) AS registration,
       try_cast(texts[13] AS BIGINT) AS session_id, texts[14] AS song, try_cast(texts[15] AS INTEGER) AS status,
       try_cast(texts[16] AS BIGINT) AS ts, texts[17] AS user_agent, try_cast(texts[18] AS BIGINT) AS user_id
FROM $checked_logs
WHERE reason IS NULL

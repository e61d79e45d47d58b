-- The load rules, for raw_text (file_path, line_no, body) and layout (position, name, kind, path).
WITH records AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{')
                    -- DuckDB also accepts trailing commas, NaN and Infinity.
                    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                   THEN body END AS document
    FROM raw_text
    WHERE regexp_matches(body, '[^ \t\r\n]')
), with_key_twice AS (
    SELECT DISTINCT file_path, line_no
    FROM records, json_tree(document) AS node
    WHERE node.parent IS NOT NULL
    GROUP BY file_path, line_no, node.parent, node.key
    HAVING count(*) > 1
), cells AS (
    SELECT file_path, line_no, position, name, kind, json_extract_string(document, path) AS text
    FROM (SELECT * FROM records ANTI JOIN with_key_twice USING (file_path, line_no)), layout
    WHERE document IS NOT NULL
), faults AS (
    SELECT *, CASE
        WHEN text IS NULL THEN NULL
        WHEN kind = 'VARCHAR' THEN CASE WHEN strlen(text) > if(name = 'gender', 1, 256) THEN 'too_long' END
        WHEN text = '' THEN NULL
        WHEN NOT regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_number'
        WHEN NOT coalesce(isfinite(try_cast(text AS DOUBLE)), false) THEN 'bad_number'
        WHEN kind = 'DOUBLE' THEN NULL
        WHEN coalesce(try_cast(text AS DECIMAL(38, 18)) % 1 <> 0, true) THEN 'bad_number'
        WHEN try_cast(text AS BIGINT) IS NULL THEN 'bad_number'
        WHEN kind = 'INTEGER' AND try_cast(text AS INTEGER) IS NULL THEN 'bad_number'
    END AS reason
    FROM cells
), well_formed AS (
    SELECT file_path, line_no, list(text ORDER BY position) AS texts,
           arg_min(name, position) FILTER (reason IS NOT NULL) AS column_name,
           arg_min(reason, position) FILTER (reason IS NOT NULL) AS reason
    FROM faults
    GROUP BY file_path, line_no
)
SELECT file_path, line_no, texts, column_name, if(texts IS NULL, 'malformed', reason) AS reason
FROM records LEFT JOIN well_formed USING (file_path, line_no)

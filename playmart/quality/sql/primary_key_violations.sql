WITH fields AS (
    SELECT table_name, key_value, field, count(*) AS row_count,
           count(DISTINCT coalesce(json_extract(content, field)::VARCHAR, 'null')) AS variants
    FROM (SELECT *, unnest(json_keys(content)) AS field FROM $all_dimension_rows WHERE table_name <> 'time')
    GROUP BY ALL
)
SELECT table_name, key_value, row_count, string_agg(field, ',' ORDER BY field) AS differing
FROM fields
WHERE variants > 1
GROUP BY ALL

WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', words[start + 1], words[start + 2], words[start + 3]) AS shingle
    FROM (SELECT *, unnest(range(greatest(len(words) - 2, 1))) AS start FROM texts WHERE len(words) > 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, a.size, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT * FROM links
    UNION SELECT reached.doc_id, reached.size, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, coalesce(min(other), doc_id) AS component_id,
       doc_id = component_id AS kept
FROM texts LEFT JOIN reached USING (doc_id)
GROUP BY doc_id

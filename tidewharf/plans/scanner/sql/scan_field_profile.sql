WITH files AS (
    SELECT feed, load_timestamp, document FROM ({{scanner_files}}) WHERE feed IS NOT NULL
), entries AS (
    SELECT feed, load_timestamp, r.key AS root_name, unnest(json_extract(r.value, '$[*]')) AS entry
    FROM files, json_each(document) r
)
SELECT feed, root_name, m.key AS member_name,
    CASE WHEN m.type = 'VARCHAR' THEN 'string'
        WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(m.type) END AS json_type,
    count(*) AS occurrences, min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
FROM entries, json_each(entry) m
WHERE json_type(entry) = 'OBJECT'
GROUP BY ALL

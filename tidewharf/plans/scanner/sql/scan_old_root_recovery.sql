WITH rooted AS (
    SELECT file_path, feed,
        CASE feed WHEN 'compliance-findings' THEN 'findings' ELSE 'instances' END AS older,
        CASE WHEN json_type(document -> ('/' || feed)) = 'ARRAY' THEN feed
            ELSE older END AS root_used,
        json_extract(document -> ('/' || root_used), '$[*]') AS found
    FROM ({{scanner_files}})
    WHERE feed IN ('compliance-findings', 'compliance-instances', 'instances-resolved')
)
SELECT file_path, element_index, feed, root_used,
    element ->> 'instance_key' AS instance_key, element ->> 'finding_key' AS finding_key
FROM (
    SELECT *, unnest(range(len(found)))::INT AS element_index, unnest(found) AS element FROM rooted
)

WITH current_elements AS ({{current_scanner_elements}}),
findings AS ({{current_findings}}),
named AS (
    SELECT element ->> 'host_id' AS host_id,
        [piece FOR piece IN split(element ->> 'asset_group_name', '/') IF piece <> ''] AS levels
    FROM ({{scanner_elements}})
    WHERE feed = 'assetGroups' AND host_id IS NOT NULL
), members AS (
    SELECT host_id, '/' || array_to_string(levels[:depth], '/') AS group_path
    FROM (SELECT *, unnest(range(len(levels))) + 1 AS depth FROM named)
)
SELECT group_path, count(DISTINCT host_id) AS hosts,
    count(DISTINCT host_id) FILTER (is_active) AS exposed_hosts,
    count(DISTINCT finding_key) FILTER (is_active) AS active_findings
FROM members LEFT JOIN findings USING (host_id)
GROUP BY group_path

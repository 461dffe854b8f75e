WITH feeds(feed, root, key_member) AS (
    VALUES ('asset', 'assets', 'asset_id'),
        ('assetGroups', 'assetGroups', 'host_id'),
        ('assets', 'assets', 'host_id'),
        ('compliance-findings', 'compliance-findings', 'finding_key'),
        ('compliance-instances', 'compliance-instances', 'instance_key'),
        ('externalIssues', 'externalIssues', 'issue_key'),
        ('findings', 'findings', 'finding_key'),
        ('instances-resolved', 'instances-resolved', 'instance_key'),
        ('justifications', 'justifications', 'finding_justification_key'),
        ('teams', 'teams', 'findings_teams_id')
), files AS (
    SELECT file_path, split_part(file_path, '/', -1) AS file_name, load_timestamp,
        CASE WHEN NOT json_valid(content) THEN NULL
            WHEN json_type(content) = 'OBJECT' THEN content::JSON END AS document
    FROM landed_files
    WHERE starts_with(file_path, 'scanner/')
)
SELECT *, json_extract(document -> ('/' || root), '$[*]') AS entries
FROM files LEFT JOIN feeds ON starts_with(file_name, feed || '-')

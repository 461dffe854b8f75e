WITH current_elements AS ({{current_scanner_elements}}),
findings AS ({{current_findings}}),
teams AS (
    SELECT element ->> 'team_id' AS team_id, element ->> 'host_id' AS host_id,
        element ->> 'finding_number' AS finding_number, element ->> 'scan_type' AS scan_type,
        first_value(element ->> 'team_name') OVER (
            PARTITION BY team_id ORDER BY load_timestamp DESC, file_path DESC, element_index DESC
        ) AS team_name
    FROM current_elements
    WHERE feed = 'teams' AND team_id IS NOT NULL
)
SELECT team_id, team_name, count(DISTINCT finding_key) AS assigned_findings,
    count(DISTINCT finding_key) FILTER (is_active) AS active_findings,
    count(DISTINCT finding_key) FILTER (is_active AND severity = 'critical') AS critical_findings,
    count(DISTINCT host_id) FILTER (is_active) AS active_hosts
FROM teams LEFT JOIN findings USING (host_id, finding_number, scan_type)
GROUP BY team_id, team_name

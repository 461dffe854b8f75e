SELECT file_path, element_index, load_timestamp,
    element ->> 'findings_teams_id' AS findings_teams_id,
    element ->> 'team_id' AS team_id,
    element ->> 'team_name' AS team_name,
    element ->> 'host_id' AS host_id,
    element ->> 'finding_number' AS finding_number,
    element ->> 'scan_type' AS scan_type,
    element ->> 'finding_justification_key' AS finding_justification_key,
    element ->> 'instance_key' AS instance_key,
    element::VARCHAR AS payload
FROM ({{scanner_elements}})
WHERE feed = 'teams'

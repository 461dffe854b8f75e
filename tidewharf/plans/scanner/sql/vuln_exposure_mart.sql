WITH current_elements AS ({{current_scanner_elements}}),
findings AS ({{current_findings}})
SELECT f.* EXCLUDE (scan_type), a.element ->> 'asset_name' AS asset_name,
    a.element ->> 'asset_criticality' AS asset_criticality,
    EXISTS (
        FROM current_elements j
        WHERE j.feed = 'justifications' AND (j.element ->> 'finding_key') = f.finding_key
    ) AS is_justified,
    (
        SELECT count(*) FROM current_elements i
        WHERE i.feed = 'externalIssues' AND (i.element ->> 'finding_key') = f.finding_key
            AND (i.element ->> 'issue_status') IS DISTINCT FROM 'Done'
    ) AS open_issues
FROM findings f
LEFT JOIN current_elements a ON a.feed = 'asset' AND a.key = f.host_id

SELECT key AS finding_key, element ->> 'host_id' AS host_id,
    element ->> 'finding_number' AS finding_number, element ->> 'scan_type' AS scan_type,
    coalesce(list_filter(
        ['critical', 'high', 'medium', 'low', 'informational'],
        lambda s: s = lower(trim(element ->> 'severity', E' \t\r\n'))
    )[1], 'unknown') AS severity,
    coalesce(lower(trim(element ->> 'status', E' \t\r\n')) = 'active', false) AS is_active
FROM current_elements
WHERE feed = 'findings'

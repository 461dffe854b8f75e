WITH current_elements AS ({{current_scanner_elements}}),
checked AS (
    SELECT coalesce(f.element ->> 'policy', 'unknown') AS policy_name,
        i.element ->> 'host_id' AS host_id,
        lower(trim(i.element ->> 'result', E' \t\r\n')) AS result
    FROM current_elements i
    LEFT JOIN current_elements f
        ON f.feed = 'compliance-findings' AND f.key = (i.element ->> 'finding_key')
    WHERE i.feed = 'compliance-instances'
)
SELECT policy_name, count(*) AS checks, count(*) FILTER (result = 'passed') AS passed,
    count(*) FILTER (result = 'failed') AS failed,
    count(DISTINCT host_id) FILTER (result = 'failed') AS failing_hosts,
    passed / nullif(passed + failed, 0) AS pass_rate
FROM checked
GROUP BY policy_name

WITH linked AS (
    SELECT feed, element_key, element ->> 'finding_key' AS finding_key,
        element ->> 'host_id' AS host_id,
        CASE WHEN feed LIKE 'compliance-%' THEN 'compliance-findings' ELSE 'findings' END AS home
    FROM ({{scanner_elements}})
)
SELECT feed, count(*) AS elements, count(*) - count(element_key) AS missing_keys,
    count(DISTINCT element_key) AS distinct_keys,
    count(finding_key) FILTER (NOT EXISTS (
        FROM linked o WHERE o.feed = e.home AND o.finding_key = e.finding_key
    )) AS unknown_findings,
    count(host_id) FILTER (NOT EXISTS (
        FROM linked o WHERE o.feed = 'asset' AND o.element_key = e.host_id
    )) AS unknown_hosts
FROM linked e
GROUP BY feed

WITH current_elements AS ({{current_scanner_elements}}),
findings AS ({{current_findings}}),
instances AS (
    SELECT element ->> 'finding_key' AS finding_key, element ->> 'discovered' AS discovered,
        element ->> 'resolved' AS resolved,
        (try_cast(resolved AS DATE) - try_cast(discovered AS DATE))::INT AS days
    FROM current_elements
    WHERE feed = 'instances-resolved'
), ranked AS (
    SELECT coalesce(f.severity, 'unknown') AS rated, resolved[:7] AS resolved_month, days,
        cume_dist() OVER (PARTITION BY rated, resolved_month ORDER BY days) AS share
    FROM instances LEFT JOIN findings f USING (finding_key)
    WHERE days >= 0 AND regexp_full_match(discovered, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(resolved, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT rated AS severity, resolved_month, count(*) AS instances, avg(days) AS mean_days,
    min(days) FILTER (share >= 0.5) AS median_days, min(days) FILTER (share >= 0.9) AS p90_days
FROM ranked
GROUP BY rated, resolved_month

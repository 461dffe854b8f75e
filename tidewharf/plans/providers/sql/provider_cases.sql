SELECT DISTINCT provider_id, monitor.source_system_id, monitor.case_provider_id
FROM (SELECT provider_id, unnest(monitor_ids) AS monitor FROM providers)
WHERE monitor.case_provider_id IS NOT NULL

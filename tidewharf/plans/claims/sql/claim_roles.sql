SELECT *, unnest([1, 2, 3, 4, 5]) AS role_id, unnest(role_providers) AS role_provider
FROM (SELECT DISTINCT * FROM ({{dated_claims}}))

SELECT provider_id, tin AS clean_tax_id, count(tin) OVER (PARTITION BY tin) AS sharing_providers
FROM ({{provider_identifiers}})

SELECT DISTINCT claim_id, role_id, provider_id, npi, tin, billing_provider_id, transaction_date
FROM ({{claim_roles}})
JOIN ({{provider_identifiers}}) ON provider_id = role_provider
WHERE transaction_date >= DATE '2025-03-01' AND (npi = '9001234567' OR tin = '070012119')

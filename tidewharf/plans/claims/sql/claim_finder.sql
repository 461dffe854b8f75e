SELECT DISTINCT
    (SELECT name FROM ref_codes WHERE code_set = 'source_system' AND code = source_system_id)
        AS source_system_name,
    src_claim_id, transaction_date,
    (SELECT name FROM ref_codes WHERE code_set = 'date_source' AND code = date_source_id)
        AS date_source,
    (SELECT name FROM ref_codes WHERE code_set = 'payer' AND code = payer_key) AS finance_parent,
    tin, CASE WHEN registry IS NOT NULL THEN p.npi END AS npi,
    registry.entity_type_code, registry.provider_name,
    (SELECT name FROM ref_codes WHERE code_set = 'npi_role' AND code = role_id) AS npi_role
FROM ({{claim_roles}})
JOIN ({{provider_identifiers}}) p ON p.provider_id = billing_provider_id
WHERE transaction_date >= DATE '2025-03-01' AND (p.npi = '9001234567' OR tin = '070012119')
    AND role_provider IN (SELECT provider_id FROM providers)

SELECT claim_id, src_claim_id, received_date, service_date, transaction_date, date_source_id,
    coalesce(payer.code, -1) AS payer_key, payer.name AS finance_parent,
    coalesce(provider_id, -1) AS provider_key, coalesce(p.npi, '-1') AS npi, tin
FROM ({{dated_claims}}) c
LEFT JOIN ref_codes payer ON payer.code_set = 'payer' AND payer.code = c.payer_key
LEFT JOIN ({{provider_identifiers}}) p ON provider_id = billing_provider_id

SELECT DISTINCT w.code AS watch_code, claim_id, billing_provider_id, transaction_date,
    CASE WHEN p.npi = w.watch.npi AND tin = w.watch.tax_id THEN 'both'
        WHEN p.npi = w.watch.npi THEN 'npi' ELSE 'tax_id' END AS matched_on
FROM ({{dated_claims}})
JOIN ({{provider_identifiers}}) p ON p.provider_id = billing_provider_id
JOIN ref_codes w ON w.code_set = 'watch' AND (p.npi = w.watch.npi OR tin = w.watch.tax_id)
WHERE transaction_date >= w.date_value

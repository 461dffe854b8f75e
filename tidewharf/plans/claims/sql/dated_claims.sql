SELECT c.*, r.date_value AS received_date, s.date_value AS service_date,
    coalesce(r.date_value, s.date_value, DATE '2026-01-01') AS transaction_date,
    CASE WHEN r.date_value IS NOT NULL THEN 1 WHEN s.date_value IS NOT NULL THEN 2
        ELSE 3 END AS date_source_id,
    [billing_provider_id, service_location_id, rendering_provider_id, attending_provider_id,
        referring_provider_id] AS role_providers
FROM claims c
LEFT JOIN ref_codes r ON r.code_set = 'date' AND r.code = c.received_date_key
LEFT JOIN ref_codes s ON s.code_set = 'date' AND s.code = c.service_date_key
WHERE claim_id IS NOT NULL

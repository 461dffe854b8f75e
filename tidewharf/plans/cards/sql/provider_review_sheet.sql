SELECT m.provider_id, case_provider_id, bank_id, m.* EXCLUDE (provider_id)
FROM ({{provider_card_metrics}}) m
LEFT JOIN ({{provider_cases}}) c ON c.provider_id = m.provider_id AND c.source_system_id = 6
LEFT JOIN ({{provider_banks}}) b ON b.provider_id = m.provider_id

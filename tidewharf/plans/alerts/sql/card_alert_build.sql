SELECT 'EXT-PMT-0002_' || provider_group_id AS id, provider_id,
    'Provider Reviews Based on VCC Activity' AS rule_name,
    [{'type': 'PROVIDER', 'id': c} FOR c IN coalesce(cases, [NULL])]
        || [{'type': 'BANK_ACCOUNT', 'id': b} FOR b IN coalesce(banks, [])] AS refs,
    [
        {'label': 'PRODUCT ENROLLMENT', 'value': '[' || array_to_string([
            json_merge_patch('{}', json_object(
                'STATUS', e.status, 'PRODUCT', e.product, 'LASTMODIFIED', e.lastmodified))
            FOR e IN enrollment], ',') || ']'},
        {'label': 'DISTINCT VCC ACCEPTORS', 'value': distinct_acceptors::VARCHAR},
        {'label': 'TOTAL DECLINES', 'value': total_declines::VARCHAR},
        {'label': 'PROVIDER TOTAL SETTLEMENT AMOUNT', 'value': settlement_amount::VARCHAR},
        {'label': 'LAST EML REPORT DATE', 'value': last_yearmonth::VARCHAR}
    ] AS other_info
FROM ({{provider_card_metrics}})
JOIN ({{provider_enrollment}}) USING (provider_id)
LEFT JOIN (
    SELECT provider_id, list(case_provider_id ORDER BY case_provider_id) AS cases
    FROM ({{provider_cases}}) WHERE source_system_id = 6 GROUP BY provider_id
) USING (provider_id)
LEFT JOIN (
    SELECT provider_id, list(bank_id ORDER BY bank_id) AS banks
    FROM ({{provider_banks}}) GROUP BY provider_id
) USING (provider_id)
WHERE last_yearmonth IS NOT NULL

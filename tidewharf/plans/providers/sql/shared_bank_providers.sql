SELECT bank_id, count(DISTINCT b.provider_id) AS provider_count,
    count(DISTINCT tin) AS tax_id_count, min(b.provider_id) AS first_provider_id,
    coalesce(sum(pymt_amt), 0)::DECIMAL(22, 2) AS settlement_amount
FROM ({{provider_banks}}) b
JOIN ({{provider_identifiers}}) p ON p.provider_id = b.provider_id
LEFT JOIN card_activity c ON c.provider_id = b.provider_id AND c.auth_status = 'Settled'
GROUP BY bank_id
HAVING provider_count >= 2

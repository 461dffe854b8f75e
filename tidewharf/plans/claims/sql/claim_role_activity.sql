SELECT provider_id, role_id, count(DISTINCT claim_id) AS claim_count,
    count(DISTINCT billing_provider_id) AS biller_count,
    coalesce(sum(billed_amount), 0)::DECIMAL(22, 2) AS billed_amount,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM ({{claim_roles}}) JOIN providers ON provider_id = role_provider
GROUP BY provider_id, role_id

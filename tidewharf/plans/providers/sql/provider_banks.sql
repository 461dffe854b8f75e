SELECT DISTINCT provider_id, account.bank_id
FROM (SELECT provider_id, unnest(bank_accounts) AS account FROM providers)
WHERE account.entity_type = 'Provider' AND account.bank_id IS NOT NULL

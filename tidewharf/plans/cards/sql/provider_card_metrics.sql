SELECT provider_id, provider_id || '_' || max(yearmonth) AS provider_group_id,
    count(DISTINCT coalesce(merchant_name, acceptor)) AS distinct_acceptors,
    count(*) FILTER (auth_status = 'Declined') AS total_declines,
    count(*) FILTER (
        txn_id IS NOT NULL OR auth_status IS DISTINCT FROM 'Declined') AS legacy_declines,
    coalesce(sum(pymt_amt) FILTER (auth_status = 'Settled'), 0)::DECIMAL(22, 2)
        AS settlement_amount,
    max(yearmonth) AS last_yearmonth
FROM card_activity
WHERE provider_id IS NOT NULL
GROUP BY provider_id

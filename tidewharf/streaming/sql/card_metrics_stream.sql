SELECT provider_id, yearmonth, count(*) AS transactions,
    count(*) FILTER (auth_status = 'Declined') AS declines,
    coalesce(sum(pymt_amt) FILTER (auth_status = 'Settled'), 0)::DECIMAL(22, 2)
        AS settlement_amount,
    count(DISTINCT coalesce(merchant_name, acceptor)) AS distinct_acceptors
FROM (SELECT DISTINCT * FROM card_activity)
WHERE provider_id IS NOT NULL AND yearmonth IS NOT NULL
GROUP BY provider_id, yearmonth

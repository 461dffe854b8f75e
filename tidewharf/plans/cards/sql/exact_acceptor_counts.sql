-- The exact numbers that acceptor_counts_approx estimates.
SELECT provider_id, coalesce(yearmonth::VARCHAR, 'all') AS period_name, count(*) AS activity_rows,
    count(DISTINCT coalesce(merchant_name, acceptor)) AS acceptors
FROM card_activity
WHERE provider_id IS NOT NULL AND yearmonth IS NOT NULL
GROUP BY GROUPING SETS ((provider_id, yearmonth), (provider_id))

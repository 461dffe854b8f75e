SELECT ring_id, ring_size, count(alert_count) AS alerted_providers,
    min(first_alert_date) AS first_alert_date,
    coalesce(sum(m.settlement_amount), 0)::DECIMAL(22, 2) AS settlement_amount,
    coalesce(sum(m.settlement_amount) FILTER (alert_count IS NULL), 0)::DECIMAL(22, 2)
        AS unalerted_amount
FROM ({{provider_rings}})
LEFT JOIN ({{alerted_provider_claims}}) USING (provider_id)
LEFT JOIN ({{provider_card_metrics}}) m USING (provider_id)
WHERE ring_size > 1
GROUP BY ring_id, ring_size

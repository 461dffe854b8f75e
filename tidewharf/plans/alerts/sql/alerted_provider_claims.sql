WITH alerted AS (
    SELECT provider_id, count(DISTINCT src_uniq_cd) AS alert_count,
        min(row_cre_dt)::DATE AS first_alert_date
    FROM (
        SELECT src_uniq_cd, row_cre_dt, unnest(refs) AS mention FROM stored_alerts
        WHERE store = 'monitoring' AND exclusion_flag = 'N' AND src_uniq_cd IS NOT NULL
    )
    JOIN ({{provider_cases}}) ON mention.type = 'PROVIDER' AND mention.id = case_provider_id
    GROUP BY provider_id
)
SELECT provider_id, alert_count, first_alert_date, count(DISTINCT claim_id) AS claim_count,
    coalesce(sum(billed_amount), 0)::DECIMAL(22, 2) AS billed_amount
FROM alerted
LEFT JOIN (SELECT DISTINCT * FROM ({{dated_claims}}))
    ON billing_provider_id = provider_id AND received_date >= first_alert_date
GROUP BY provider_id, alert_count, first_alert_date

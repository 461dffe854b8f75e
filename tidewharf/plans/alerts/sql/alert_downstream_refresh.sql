WITH downstream AS (FROM stored_alerts WHERE store = 'downstream')
SELECT alert_id, {{alert_values}}, 'kept' AS row_action FROM downstream
UNION ALL
SELECT alert_id, {{alert_values}}, 'copied'
FROM stored_alerts ANTI JOIN downstream USING (src_uniq_cd)
WHERE store = 'monitoring' AND rule_name = 'Common Accounts Payable ACH'
    AND src_uniq_cd IS NOT NULL

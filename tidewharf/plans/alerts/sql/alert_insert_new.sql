-- The ids of inserted alerts are open, and null here.
WITH monitoring AS (FROM stored_alerts WHERE store = 'monitoring')
SELECT alert_id, {{alert_values}}, 'kept' AS row_action FROM monitoring
UNION ALL
SELECT NULL, *, 'inserted' FROM ({{candidate_alerts}}) ANTI JOIN monitoring USING (src_uniq_cd)

SELECT alert_id, {{alert_values}}, snap_cre_dt FROM ({{retained_snapshots}})
UNION ALL
SELECT alert_id, {{alert_values}}, DATE '2026-01-01' FROM stored_alerts WHERE store = 'downstream'

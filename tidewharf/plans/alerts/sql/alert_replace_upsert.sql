-- The ids of inserted alerts are open, and null here.
WITH monitoring AS (FROM stored_alerts WHERE store = 'monitoring'),
candidates AS ({{candidate_alerts}}),
earlier AS (
    SELECT src_uniq_cd, min(alert_id) AS alert_id, min(row_cre_dt) AS created
    FROM monitoring GROUP BY src_uniq_cd
)
SELECT alert_id, {{alert_values}}, 'kept' AS row_action
FROM monitoring ANTI JOIN candidates USING (src_uniq_cd)
UNION ALL
SELECT alert_id, c.* REPLACE (
        coalesce(created, c.row_cre_dt) AS triggered_at,
        coalesce(created, c.row_cre_dt) AS row_cre_dt
    ), CASE WHEN alert_id IS NULL THEN 'inserted' ELSE 'replaced' END
FROM candidates c LEFT JOIN earlier USING (src_uniq_cd)

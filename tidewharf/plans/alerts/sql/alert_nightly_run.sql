WITH after_insert AS (
{{alert_insert_new}}
), before_refresh AS (
    SELECT rule_name, src_uniq_cd FROM stored_alerts WHERE store = 'downstream'
), after_refresh AS (
    FROM before_refresh
    UNION ALL
    SELECT rule_name, src_uniq_cd FROM after_insert ANTI JOIN before_refresh USING (src_uniq_cd)
    WHERE src_uniq_cd IS NOT NULL
        AND rule_name IN ('Common Accounts Payable ACH', 'Provider Reviews Based on VCC Activity')
), stores(store, rule_name, snap_cre_dt, src_uniq_cd) AS (
    SELECT 'monitoring', rule_name, NULL::DATE, src_uniq_cd FROM after_insert
    UNION ALL SELECT 'downstream', rule_name, NULL, src_uniq_cd FROM after_refresh
    UNION ALL SELECT 'snapshot', rule_name, DATE '2026-01-01', src_uniq_cd FROM after_refresh
    UNION ALL SELECT 'snapshot', rule_name, snap_cre_dt, src_uniq_cd FROM ({{retained_snapshots}})
)
SELECT store, rule_name, snap_cre_dt, count(*) AS alert_rows,
    count(DISTINCT src_uniq_cd) AS alert_keys
FROM stores
GROUP BY ALL

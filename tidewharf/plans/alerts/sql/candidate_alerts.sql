SELECT id, TIMESTAMP '2026-01-01' AS triggered_at, rule_name, refs, other_info,
    6 AS source_system_id, '6_' || id AS src_uniq_cd, triggered_at AS row_cre_dt,
    triggered_at AS row_mod_dt, 'N' AS exclusion_flag
FROM ({{card_alert_build}})

WITH systems AS (FROM ref_codes WHERE code_set = 'source_system'),
staged AS (
    SELECT code || '_' || id AS src_uniq_cd, code AS source_system_id, id, rule_name, refs,
        other_info
    FROM ({{card_alert_build}}), systems
    WHERE name IN (SELECT name FROM systems WHERE code IN (3, 6)) OR name = 'Retired System'
),
known AS (
    SELECT src_uniq_cd, min(row_cre_dt) AS created FROM stored_alerts WHERE store = 'monitoring'
    GROUP BY src_uniq_cd
)
SELECT staged.*, created IS NULL AS is_new, coalesce(created, TIMESTAMP '2026-01-01') AS row_cre_dt
FROM staged LEFT JOIN known USING (src_uniq_cd)

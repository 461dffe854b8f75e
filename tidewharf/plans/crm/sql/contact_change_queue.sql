-- All columns but update_id, whose values are open.
SELECT *, TIMESTAMP '2026-01-01' AS row_cre_dt, 'MARKETING_DEVELOPER' AS row_cre_usr_id
FROM ({{distinct_contact_changes}})

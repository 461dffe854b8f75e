-- All columns but update_id, whose values are open.
SELECT * EXCLUDE (create_date)
FROM ({{contacts_as_text}})
WHERE contactid IN (
    SELECT DISTINCT contactid FROM contact_matrix WHERE contactid IS NOT NULL ORDER BY 1 LIMIT 100
)

WITH matrix AS (
    SELECT 'ACCOUNT' AS object_type, company_id AS id, count(*) AS n, 0 AS orphans
    FROM company_matrix WHERE company_id IS NOT NULL GROUP BY company_id
    UNION ALL
    SELECT 'CONTACT', contactid, count(*),
        count(*) FILTER (NOT EXISTS (FROM company_matrix WHERE company_id = accountid))
    FROM contact_matrix WHERE contactid IS NOT NULL GROUP BY contactid
), mirror AS (
    SELECT object_type, id, count(*) AS n
    FROM crm_mirror WHERE object_type IN ('ACCOUNT', 'CONTACT') GROUP BY ALL
)
SELECT object_type, id, coalesce(matrix.n, 0) AS matrix_rows, coalesce(mirror.n, 0) AS mirror_rows,
    coalesce(orphans, 0) AS orphan_rows
FROM matrix FULL JOIN mirror USING (object_type, id)
WHERE matrix_rows <> 1 OR mirror_rows <> 1 OR orphan_rows > 0

SELECT m.id AS accountid, c.mkt_relevant AS matrix_relevant, m.mkt_relevant__c AS mirror_relevant,
    CASE c.mkt_relevant WHEN '1' THEN 'activate' ELSE 'deactivate' END AS needed_change
FROM company_matrix c
JOIN crm_mirror m ON m.id = c.company_id AND m.object_type = 'ACCOUNT'
WHERE (coalesce(c.mkt_relevant, '0') = '0' AND m.mkt_relevant__c = '1')
    OR (c.mkt_relevant = '1' AND coalesce(m.mkt_relevant__c, '0') = '0')

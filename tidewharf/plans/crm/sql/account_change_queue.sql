-- All columns but update_id, whose values are open.
SELECT c.company_id AS accountid,
    CASE c.mkt_relevant WHEN '1' THEN 'changed' ELSE 'deactivated' END AS reason,
    c.* EXCLUDE (company_id),
    TIMESTAMP '2026-01-01' AS row_cre_dt, 'MARKETING_DEVELOPER' AS row_cre_usr_id
FROM (SELECT company_id, COLUMNS('^mkt_')::VARCHAR FROM company_matrix) c
JOIN crm_mirror m ON m.id = c.company_id AND m.object_type = 'ACCOUNT'
WHERE (c.mkt_relevant = '0' AND m.mkt_relevant__c = '1') OR (c.mkt_relevant = '1' AND (
    coalesce(c.mkt_website, '') <> coalesce(m.mkt_website__c, '')
    OR coalesce(c.mkt_enrichment_id, '') <> coalesce(m.mkt_enrichment_id__c, '')
    OR coalesce(c.mkt_account_parent_vert, '') <> coalesce(m.mkt_account_parent_vert__c, '')
    OR coalesce(c.mkt_account_vert, '') <> coalesce(m.mkt_account_vert__c, '')
    OR coalesce(c.mkt_relevant, '') <> coalesce(m.mkt_relevant__c, '')
    OR coalesce(c.mkt_segmentation_1, '') <> coalesce(m.mkt_segmentation_1__c, '')
    OR coalesce(c.mkt_segmentation_2, '') <> coalesce(m.mkt_segmentation_2__c, '')
    OR coalesce(c.mkt_segmentation_3, '') <> coalesce(m.mkt_segmentation_3__c, '')
    OR coalesce(c.mkt_segmentation_4, '') <> coalesce(m.mkt_segmentation_4__c, '')
    OR coalesce(c.mkt_prediction_1, '') <> coalesce(m.mkt_prediction_1__c, '')
    OR coalesce(c.mkt_prediction_2, '') <> coalesce(m.mkt_prediction_2__c, '')
    OR coalesce(c.mkt_prediction_3, '') <> coalesce(m.mkt_prediction_3__c, '')
    OR coalesce(c.mkt_prediction_4, '') <> coalesce(m.mkt_prediction_4__c, '')
    OR coalesce(c.mkt_csat, '') <> coalesce(m.mkt_csat__c, '')
    OR coalesce(c.mkt_nps, '') <> coalesce(m.mkt_nps__c, '')))

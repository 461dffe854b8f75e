SELECT c.*, o.mkt_relevant, m.mkt_email__c,
    coalesce(c.mkt_email, '') <> coalesce(m.mkt_email__c, '')
    OR coalesce(c.mkt_title, '') <> coalesce(m.mkt_title__c, '')
    OR coalesce(c.mkt_title_hierarchy, '') <> coalesce(m.mkt_title_hierarchy__c, '')
    OR coalesce(c.mkt_management_hierarchy, '') <> coalesce(m.mkt_management_hierarchy__c, '')
    OR coalesce(c.mkt_job_function, '') <> coalesce(m.mkt_job_function__c, '')
    OR coalesce(c.mkt_department, '') <> coalesce(m.mkt_department__c, '')
    OR coalesce(c.mkt_decision_type, '') <> coalesce(m.mkt_decision_type__c, '')
    OR coalesce(c.mkt_enrichment_id, '') <> coalesce(m.mkt_enrichment_id__c, '')
    OR coalesce(c.mkt_segmentation_a, '') <> coalesce(m.mkt_segmentation_a__c, '')
    OR coalesce(c.mkt_segmentation_b, '') <> coalesce(m.mkt_segmentation_b__c, '')
    OR coalesce(c.mkt_segmentation_c, '') <> coalesce(m.mkt_segmentation_c__c, '')
    OR coalesce(c.mkt_segmentation_d, '') <> coalesce(m.mkt_segmentation_d__c, '')
    OR coalesce(c.mkt_prediction_a, '') <> coalesce(m.mkt_prediction_a__c, '')
    OR coalesce(c.mkt_prediction_b, '') <> coalesce(m.mkt_prediction_b__c, '')
    OR coalesce(c.mkt_prediction_c, '') <> coalesce(m.mkt_prediction_c__c, '')
    OR coalesce(c.mkt_prediction_d, '') <> coalesce(m.mkt_prediction_d__c, '')
    OR coalesce(c.mkt_primary_contact, '') <> coalesce(m.mkt_primary_contact__c, '') AS changed
FROM ({{contacts_as_text}}) c
JOIN company_matrix o ON o.company_id = c.accountid AND o.mkt_relevant IN ('0', '1')
JOIN crm_mirror m ON m.id = c.contactid AND m.object_type = 'CONTACT'

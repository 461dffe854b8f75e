WITH compared AS (
    SELECT c.contactid, unnest([
        ['mkt_email', c.mkt_email, m.mkt_email__c],
        ['mkt_title', c.mkt_title, m.mkt_title__c],
        ['mkt_title_hierarchy', c.mkt_title_hierarchy, m.mkt_title_hierarchy__c],
        ['mkt_management_hierarchy', c.mkt_management_hierarchy, m.mkt_management_hierarchy__c],
        ['mkt_job_function', c.mkt_job_function, m.mkt_job_function__c],
        ['mkt_department', c.mkt_department, m.mkt_department__c],
        ['mkt_decision_type', c.mkt_decision_type, m.mkt_decision_type__c],
        ['mkt_enrichment_id', c.mkt_enrichment_id, m.mkt_enrichment_id__c],
        ['mkt_segmentation_a', c.mkt_segmentation_a, m.mkt_segmentation_a__c],
        ['mkt_segmentation_b', c.mkt_segmentation_b, m.mkt_segmentation_b__c],
        ['mkt_segmentation_c', c.mkt_segmentation_c, m.mkt_segmentation_c__c],
        ['mkt_segmentation_d', c.mkt_segmentation_d, m.mkt_segmentation_d__c],
        ['mkt_prediction_a', c.mkt_prediction_a, m.mkt_prediction_a__c],
        ['mkt_prediction_b', c.mkt_prediction_b, m.mkt_prediction_b__c],
        ['mkt_prediction_c', c.mkt_prediction_c, m.mkt_prediction_c__c],
        ['mkt_prediction_d', c.mkt_prediction_d, m.mkt_prediction_d__c],
        ['mkt_primary_contact', c.mkt_primary_contact, m.mkt_primary_contact__c]
    ]) AS field
    FROM ({{contacts_as_text}}) c
    JOIN ({{newest_contacts}}) m ON m.id = c.contactid
)
{{classified_differences}}

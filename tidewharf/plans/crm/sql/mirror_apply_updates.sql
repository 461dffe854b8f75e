WITH updates AS (
    SELECT q.*, r.row_cre_dt AS acknowledged_at
    FROM update_queue q JOIN response_log r USING (update_id)
    WHERE contactid IS NOT NULL AND {{is_acknowledgement}}
    QUALIFY row_number() OVER (
        PARTITION BY contactid ORDER BY r.row_cre_dt DESC, update_id DESC) = 1
), paired AS (
    SELECT *, CASE WHEN id IS NULL THEN 'inserted'
        WHEN NOT isdeleted AND systemmodstamp < acknowledged_at THEN 'updated'
        ELSE 'kept' END AS row_action
    FROM ({{newest_contacts}}) FULL JOIN updates ON id = contactid
)
SELECT contactid AS id, acknowledged_at AS systemmodstamp, row_action, {{contact_fields}}
FROM paired WHERE row_action <> 'kept'
UNION ALL
SELECT id, systemmodstamp, row_action,
    mkt_email__c, mkt_title__c, mkt_title_hierarchy__c, mkt_management_hierarchy__c,
    mkt_job_function__c, mkt_department__c, mkt_decision_type__c, mkt_enrichment_id__c,
    mkt_segmentation_a__c, mkt_segmentation_b__c, mkt_segmentation_c__c, mkt_segmentation_d__c,
    mkt_prediction_a__c, mkt_prediction_b__c, mkt_prediction_c__c, mkt_prediction_d__c,
    mkt_primary_contact__c
FROM paired WHERE row_action = 'kept'

WITH newest AS (
    FROM crm_mirror WHERE object_type = 'ACCOUNT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1
), compared AS (
    SELECT id AS accountid, unnest([
        ['mkt_website', mkt_website::VARCHAR, mkt_website__c],
        ['mkt_enrichment_id', mkt_enrichment_id::VARCHAR, mkt_enrichment_id__c],
        ['mkt_account_parent_vert', mkt_account_parent_vert::VARCHAR, mkt_account_parent_vert__c],
        ['mkt_account_vert', mkt_account_vert::VARCHAR, mkt_account_vert__c],
        ['mkt_relevant', mkt_relevant::VARCHAR, mkt_relevant__c],
        ['mkt_segmentation_1', mkt_segmentation_1::VARCHAR, mkt_segmentation_1__c],
        ['mkt_segmentation_2', mkt_segmentation_2::VARCHAR, mkt_segmentation_2__c],
        ['mkt_segmentation_3', mkt_segmentation_3::VARCHAR, mkt_segmentation_3__c],
        ['mkt_segmentation_4', mkt_segmentation_4::VARCHAR, mkt_segmentation_4__c],
        ['mkt_prediction_1', mkt_prediction_1::VARCHAR, mkt_prediction_1__c],
        ['mkt_prediction_2', mkt_prediction_2::VARCHAR, mkt_prediction_2__c],
        ['mkt_prediction_3', mkt_prediction_3::VARCHAR, mkt_prediction_3__c],
        ['mkt_prediction_4', mkt_prediction_4::VARCHAR, mkt_prediction_4__c],
        ['mkt_csat', mkt_csat::VARCHAR, mkt_csat__c],
        ['mkt_nps', mkt_nps::VARCHAR, mkt_nps__c]
    ]) AS field
    FROM company_matrix JOIN newest ON id = company_id
)
{{classified_differences}}

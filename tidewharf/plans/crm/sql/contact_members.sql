'CONTACTID', contactid, 'MKT_EMAIL', mkt_email, 'MKT_TITLE', mkt_title,
'MKT_TITLE_HIERARCHY', mkt_title_hierarchy, 'MKT_MANAGEMENT_HIERARCHY', mkt_management_hierarchy,
'MKT_JOB_FUNCTION', mkt_job_function, 'MKT_DEPARTMENT', mkt_department,
'MKT_DECISION_TYPE', mkt_decision_type, 'MKT_ENRICHMENT_ID', mkt_enrichment_id,
'MKT_SEGMENTATION_A', mkt_segmentation_a, 'MKT_SEGMENTATION_B', mkt_segmentation_b,
'MKT_SEGMENTATION_C', mkt_segmentation_c, 'MKT_SEGMENTATION_D', mkt_segmentation_d,
'MKT_PREDICTION_A', mkt_prediction_a, 'MKT_PREDICTION_B', mkt_prediction_b,
'MKT_PREDICTION_C', mkt_prediction_c, 'MKT_PREDICTION_D', mkt_prediction_d,
'MKT_PRIMARY_CONTACT', mkt_primary_contact

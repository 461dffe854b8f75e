mkt_email, mkt_title, mkt_title_hierarchy, mkt_management_hierarchy, mkt_job_function,
mkt_department, mkt_decision_type, mkt_enrichment_id, mkt_segmentation_a, mkt_segmentation_b,
mkt_segmentation_c, mkt_segmentation_d, mkt_prediction_a, mkt_prediction_b, mkt_prediction_c,
mkt_prediction_d, mkt_primary_contact

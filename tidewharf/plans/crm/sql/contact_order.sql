contactid NULLS FIRST, accountid NULLS FIRST, mkt_email NULLS FIRST, mkt_title NULLS FIRST,
mkt_title_hierarchy NULLS FIRST, mkt_management_hierarchy NULLS FIRST,
mkt_job_function NULLS FIRST, mkt_department NULLS FIRST, mkt_decision_type NULLS FIRST,
mkt_enrichment_id NULLS FIRST, mkt_segmentation_a NULLS FIRST, mkt_segmentation_b NULLS FIRST,
mkt_segmentation_c NULLS FIRST, mkt_segmentation_d NULLS FIRST, mkt_prediction_a NULLS FIRST,
mkt_prediction_b NULLS FIRST, mkt_prediction_c NULLS FIRST, mkt_prediction_d NULLS FIRST,
mkt_primary_contact NULLS FIRST

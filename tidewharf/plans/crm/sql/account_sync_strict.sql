SELECT 1::BIGINT AS load_nbr, accountid,
    json_merge_patch('{}', json_object(
        'ACCOUNTID', accountid, 'MKT_WEBSITE', mkt_website,
        'MKT_ENRICHMENT_ID', mkt_enrichment_id,
        'MKT_ACCOUNT_PARENT_VERT', mkt_account_parent_vert, 'MKT_ACCOUNT_VERT', mkt_account_vert,
        'MKT_RELEVANT', mkt_relevant, 'MKT_SEGMENTATION_1', mkt_segmentation_1,
        'MKT_SEGMENTATION_2', mkt_segmentation_2, 'MKT_SEGMENTATION_3', mkt_segmentation_3,
        'MKT_SEGMENTATION_4', mkt_segmentation_4, 'MKT_PREDICTION_1', mkt_prediction_1,
        'MKT_PREDICTION_2', mkt_prediction_2, 'MKT_PREDICTION_3', mkt_prediction_3,
        'MKT_PREDICTION_4', mkt_prediction_4, 'MKT_CSAT', mkt_csat, 'MKT_NPS', mkt_nps
    ))::VARCHAR AS request_json,
    200 AS response_status, coalesce(mkt_website, '') = '' AS failed,
    CASE WHEN bool_or(coalesce(mkt_website, '') = '') OVER () THEN 0 ELSE 1 END AS load_status
FROM (
{{account_change_queue}}
)

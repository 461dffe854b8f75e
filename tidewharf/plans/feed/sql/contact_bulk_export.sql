SELECT nullif(contactid, '') AS id, nullif(mkt_email, '') AS mkt_email,
    nullif(mkt_title, '') AS mkt_title, nullif(mkt_segmentation_a, '') AS mkt_segmentation_a,
    nullif(mkt_prediction_a, '') AS mkt_prediction_a,
    nullif(mkt_primary_contact, '') AS mkt_primary_contact
FROM ({{pending_updates}})

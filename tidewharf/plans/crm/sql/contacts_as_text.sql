SELECT accountid, contactid, create_date, COLUMNS('^mkt_')::VARCHAR FROM contact_matrix

json_merge_patch('{}', json_object('ACCOUNTID', accountid, {{contact_members}}))::VARCHAR

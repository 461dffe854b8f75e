SELECT update_id, contactid, outcome, survivor_id
FROM update_queue JOIN ({{contact_merge_survivors}}) ON id = contactid
